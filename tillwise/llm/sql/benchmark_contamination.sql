WITH all_words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (
        SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
        UNION ALL SELECT NULL, item_id::VARCHAR, text, true FROM benchmark
    )
),
starts AS (
    SELECT doc_id, item_id, is_item, len(words) AS n_words, unnest(range(1, len(words) + 1)) AS start,
           unnest([words[i:i + 9] FOR i IN range(1, len(words) + 1)]) AS ahead
    FROM all_words
),
windows AS (
    SELECT item_id, ahead AS passage FROM starts WHERE is_item AND len(ahead) = least(n_words, 10)
),
hits AS (
    SELECT doc_id, windows.item_id, unnest(range(start, start + width)) AS word
    FROM starts, (SELECT DISTINCT len(passage) AS width FROM windows), windows
    WHERE NOT is_item AND ahead[1:width] = passage AND len(passage) = width
)
SELECT doc_id,
       len(any_value(words)) AS n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM all_words LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
GROUP BY doc_id

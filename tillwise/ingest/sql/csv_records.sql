-- Every delivered line that is a record, with its unquoted fields and the reason to reject it, if any.
WITH layouts (target_table, kinds) AS (
    VALUES ('dim_date', ['date', 'int', 'int', 'text', 'int', 'int', 'text', 'int', 'int', 'int', 'int']),
           ('dim_store', ['id', 'text', 'text', 'text', 'text', 'date', 'rate']),
           ('dim_supplier', ['id', 'text', 'int', 'rate']),
           ('dim_product', ['id', 'text', 'text', 'money', 'money', 'rate', 'text', 'id']),
           ('fact_sales', ['id', 'date', 'id', 'id', 'int', 'money', 'rate', 'money', 'money']),
           ('fact_inventory', ['id', 'date', 'id', 'id', 'int', 'int', 'id'])
),
lines AS (SELECT *, false AS is_master FROM csv_lines UNION ALL SELECT *, true FROM master_csv_lines),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM lines JOIN layouts USING (target_table)
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
checked AS (
    SELECT *, list_transform(fields, lambda field, position: field IS NULL OR CASE kinds[position]
        WHEN 'id' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'int' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS INT) IS NOT NULL
        WHEN 'money' THEN regexp_full_match(field, '-?\d+(\.\d+)?')
            AND try_cast(try_cast(field AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) IS NOT NULL
        WHEN 'rate' THEN regexp_full_match(field, '-?\d+(\.\d+)?')
            AND try_cast(try_cast(field AS DECIMAL(38, 3)) AS DECIMAL(5, 3)) IS NOT NULL
        WHEN 'date' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d')
            AND field >= '0001' AND try_cast(field AS DATE) IS NOT NULL
        ELSE true
    END) AS readable
    FROM split
)
SELECT * EXCLUDE (kinds, readable),
       CASE WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'bad_quoting'
            WHEN len(fields) <> len(kinds) THEN 'field_count'
            WHEN fields[1] IS NULL THEN 'missing_key'
            WHEN list_contains(readable, false) THEN 'bad_value'
       END AS reason
FROM checked

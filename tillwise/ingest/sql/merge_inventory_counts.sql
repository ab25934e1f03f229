WITH delivered AS (
    SELECT try_cast(fields[1] AS BIGINT) AS inventory_id, try_cast(fields[2] AS DATE) AS date_id
    FROM (${csv_records})
    WHERE target_table = 'fact_inventory' AND NOT is_master AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY arrived_at, line_id) = 1
)
SELECT date_id, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added
FROM (
    SELECT date_id, false AS is_new FROM fact_inventory
    UNION ALL SELECT date_id, true FROM delivered ANTI JOIN fact_inventory USING (inventory_id)
)
GROUP BY ALL

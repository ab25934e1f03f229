WITH delivered AS (
    SELECT try_cast(fields[1] AS BIGINT) AS product_id,
           fields[2] AS product_name,
           fields[3] AS category,
           try_cast(fields[4] AS DECIMAL(18, 2)) AS unit_price,
           try_cast(fields[5] AS DECIMAL(18, 2)) AS unit_cost,
           try_cast(fields[6] AS DECIMAL(5, 3)) AS margin_pct,
           fields[7] AS seasonality_type,
           try_cast(fields[8] AS BIGINT) AS supplier_id,
           arrived_at::DATE AS valid_from
    FROM (${csv_records})
    WHERE target_table = 'dim_product' AND NOT is_master AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY arrived_at DESC, line_id DESC) = 1
),
changes AS (
    SELECT *, row(product_name, category, unit_price, unit_cost, margin_pct, seasonality_type, supplier_id) AS content
    FROM (SELECT *, NULL::DATE AS valid_from FROM dim_product UNION ALL SELECT * FROM delivered)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, (row_number() OVER in_order)::INT AS version_no, * EXCLUDE (product_id, content),
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)

WITH delivered AS (
    SELECT try_cast(fields[1] AS BIGINT) AS product_id,
           fields[2] AS product_name,
           fields[3] AS category,
           try_cast(fields[4] AS DECIMAL(18, 2)) AS unit_price,
           try_cast(fields[5] AS DECIMAL(18, 2)) AS unit_cost,
           try_cast(fields[6] AS DECIMAL(5, 3)) AS margin_pct,
           fields[7] AS seasonality_type,
           try_cast(fields[8] AS BIGINT) AS supplier_id
    FROM (${csv_records})
    WHERE target_table = 'dim_product' AND NOT is_master AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY arrived_at DESC, line_id DESC) = 1
),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM dim_product)
SELECT *, if(product_id IN (SELECT product_id FROM dim_product), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM dim_product ANTI JOIN changed USING (product_id)

SELECT line_id, file_name,
       try_cast(fields[1] AS BIGINT) AS transaction_id,
       try_cast(fields[2] AS DATE) AS date_id,
       try_cast(fields[3] AS BIGINT) AS store_id,
       try_cast(fields[4] AS BIGINT) AS product_id,
       try_cast(fields[5] AS INT) AS quantity_sold,
       try_cast(fields[6] AS DECIMAL(18, 2)) AS unit_price,
       try_cast(fields[7] AS DECIMAL(5, 3)) AS discount_pct,
       try_cast(fields[8] AS DECIMAL(18, 2)) AS revenue,
       try_cast(fields[9] AS DECIMAL(18, 2)) AS cost
FROM (${csv_records})
WHERE target_table = 'fact_sales' AND NOT is_master AND reason IS NULL

WITH numbered AS (
    SELECT *, arrived_at::DATE AS arrival_date,
           row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, delivery_id) AS occurrence
    FROM sales_feed
)
SELECT arrival_date,
       count(DISTINCT file_name) AS files,
       count(*) AS delivered_rows,
       count(*) FILTER (occurrence > 1) AS repeated_id_rows,
       count(*) FILTER (date_id < arrival_date - 1) AS late_rows,
       count(*) FILTER (
           date_id IS NULL OR store_id IS NULL OR product_id IS NULL OR quantity_sold IS NULL
           OR unit_price IS NULL OR discount_pct IS NULL OR revenue IS NULL OR cost IS NULL
       ) AS rows_with_nulls,
       count(*) FILTER (quantity_sold <= 0) AS non_positive_quantity,
       count(*) FILTER (revenue <= 0) AS non_positive_revenue
FROM numbered
GROUP BY ALL

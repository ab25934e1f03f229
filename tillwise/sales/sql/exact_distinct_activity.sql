SELECT region, year, month,
       count(*) AS sales_rows,
       count(DISTINCT product_id) AS active_products,
       count(DISTINCT (store_id, product_id)) FILTER (product_id IS NOT NULL) AS active_pairs,
       count(DISTINCT transaction_id) AS distinct_transactions
FROM fact_sales JOIN dim_store USING (store_id) JOIN dim_date USING (date_id)
GROUP BY ALL

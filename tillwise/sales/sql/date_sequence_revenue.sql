WITH store_days AS (SELECT store_id, DATE '2025-01-01' + unnest(range(30))::INT AS date_id FROM dim_store)
SELECT store_id, date_id AS generated_date,
       count(transaction_id) AS transactions,
       coalesce(sum(revenue), 0) AS daily_revenue
FROM store_days LEFT JOIN fact_sales USING (store_id, date_id)
GROUP BY ALL

SELECT region, count(*) AS transactions, sum(revenue) AS total_revenue
FROM fact_sales JOIN dim_store USING (store_id)
WHERE region = 'North' AND date_id BETWEEN DATE '2024-10-01' AND DATE '2024-11-30'
GROUP BY ALL

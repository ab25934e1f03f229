SELECT region, year, sum(revenue) AS annual_revenue
FROM fact_sales JOIN dim_store USING (store_id) JOIN dim_date USING (date_id)
WHERE year IN (2023, 2024)
GROUP BY ALL

WITH first_sales AS (SELECT store_id, min(date_id) AS first_sale_date FROM fact_sales GROUP BY ALL)
SELECT store_id, first_sale_date, year, month, count(DISTINCT date_id) AS active_days
FROM fact_sales JOIN first_sales USING (store_id) JOIN dim_date USING (date_id)
GROUP BY ALL

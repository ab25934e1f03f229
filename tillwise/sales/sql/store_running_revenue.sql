SELECT store_id, date_id,
       sum(revenue) AS daily_revenue,
       sum(sum(revenue)) OVER (PARTITION BY store_id ORDER BY date_id) AS cumulative_revenue
FROM fact_sales
WHERE date_id IS NOT NULL
GROUP BY store_id, date_id

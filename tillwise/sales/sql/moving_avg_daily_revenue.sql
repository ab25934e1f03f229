SELECT date_id,
       sum(revenue) AS daily_revenue,
       round((avg(sum(revenue)) OVER (ORDER BY date_id ROWS 6 PRECEDING))::DECIMAL(38, 6), 2) AS moving_avg_7day
FROM fact_sales
WHERE date_id IS NOT NULL
GROUP BY date_id

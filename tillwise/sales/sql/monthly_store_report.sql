SELECT store_name, year, month,
       sum(revenue) AS monthly_revenue,
       sum(quantity_sold)::BIGINT AS monthly_units,
       sum(revenue) - sum(cost) AS monthly_profit
FROM fact_sales JOIN dim_store USING (store_id) JOIN dim_date USING (date_id)
WHERE (year, month) = (2024, 11)
GROUP BY ALL

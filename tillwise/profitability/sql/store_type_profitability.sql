SELECT store_type,
       count(DISTINCT store_id) AS num_stores,
       sum(revenue) AS total_revenue,
       total_revenue - sum(cost) AS total_profit,
       round((100 * total_profit / nullif(total_revenue, 0))::DECIMAL(38, 10), 2) AS margin_pct
FROM fact_sales JOIN dim_store USING (store_id)
GROUP BY store_type

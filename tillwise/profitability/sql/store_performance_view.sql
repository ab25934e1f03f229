SELECT store_id, store_name, region, store_type,
       count(*) AS total_transactions,
       sum(quantity_sold)::BIGINT AS total_units_sold,
       sum(revenue) AS total_revenue,
       sum(cost) AS total_cost,
       total_revenue - total_cost AS gross_profit,
       round((100 * gross_profit / nullif(total_revenue, 0))::DECIMAL(38, 10), 2) AS gross_margin_pct
FROM fact_sales JOIN dim_store USING (store_id)
GROUP BY 1, 2, 3, 4

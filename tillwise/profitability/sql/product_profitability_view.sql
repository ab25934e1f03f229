SELECT product_id, product_name, category,
       sum(quantity_sold)::BIGINT AS total_units_sold,
       sum(revenue) AS total_revenue,
       total_revenue - sum(cost) AS gross_profit,
       round(avg(discount_pct)::DECIMAL(38, 12), 3) AS avg_discount_pct,
       round((100 * gross_profit / nullif(total_revenue, 0))::DECIMAL(38, 10), 2) AS margin_pct
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY 1, 2, 3

SELECT category,
       sum(units)::BIGINT AS units_sold,
       avg(stock) AS avg_stock_on_hand,
       round((units_sold / nullif(avg_stock_on_hand, 0))::DECIMAL(38, 9), 2) AS turnover_ratio
FROM dim_product
JOIN (SELECT product_id, sum(quantity_sold) AS units FROM fact_sales GROUP BY ALL) USING (product_id)
JOIN (SELECT product_id, avg(stock_on_hand) AS stock FROM fact_inventory GROUP BY ALL) USING (product_id)
GROUP BY category

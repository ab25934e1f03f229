SELECT store_id, product_id, store_name, product_name, category, sum(quantity_sold)::BIGINT AS units_sold_30d
FROM (${recent_sales}) JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
GROUP BY ALL
HAVING units_sold_30d < 20

SELECT region, category,
       sum(quantity_sold)::BIGINT AS units,
       sum(quantity_sold::BIGINT * sale.unit_price) AS shelf_value,
       sum(quantity_sold::BIGINT * product.unit_price) AS list_value,
       100 * shelf_value / list_value AS price_index
FROM fact_sales sale JOIN dim_store USING (store_id) JOIN dim_product product USING (product_id)
WHERE quantity_sold > 0 AND sale.unit_price IS NOT NULL AND product.unit_price > 0
GROUP BY region, category

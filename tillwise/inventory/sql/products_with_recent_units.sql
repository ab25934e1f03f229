SELECT *
FROM dim_product
LEFT JOIN (SELECT product_id, sum(quantity_sold) AS recent_units FROM (${recent_sales}) GROUP BY ALL) USING (product_id)

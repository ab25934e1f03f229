SELECT month, month_name, category, sum(quantity_sold)::BIGINT AS total_units
FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_product USING (product_id)
GROUP BY ALL

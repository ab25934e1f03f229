SELECT sale.*, category, product_name, region, store_type, store_name,
       year, month, month_name, is_weekend, is_festive_season
FROM fact_sales sale
JOIN dim_product USING (product_id)
JOIN dim_store USING (store_id)
JOIN dim_date USING (date_id)

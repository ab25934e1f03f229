SELECT product_id, product_name, category
FROM dim_product
ANTI JOIN (SELECT product_id FROM fact_sales JOIN dim_store USING (store_id) WHERE region = 'Central')
    USING (product_id)

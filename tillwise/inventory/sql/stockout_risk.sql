SELECT inventory_id, date_id, store_name, product_name, stock_on_hand, reorder_level, lead_time_days,
       round((stock_on_hand / nullif(reorder_level, 0))::DECIMAL(38, 10), 2) AS stock_coverage_ratio
FROM fact_inventory
JOIN dim_supplier USING (supplier_id) JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
WHERE stock_on_hand < reorder_level AND lead_time_days >= 10

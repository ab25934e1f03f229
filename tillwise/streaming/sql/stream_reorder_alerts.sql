SELECT store_id, product_id, date_id, store_name, product_name, stock_on_hand, reorder_level,
       reorder_level::BIGINT - stock_on_hand AS units_short, supplier_name, lead_time_days
FROM (${latest_counts})
JOIN dim_supplier USING (supplier_id) JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
WHERE stock_on_hand < reorder_level

SELECT inventory_id, date_id, store_id, product_id, product_name, stock_on_hand, reorder_level, lead_time_days,
       ${order_quantity} AS suggested_reorder_qty
FROM fact_inventory JOIN dim_supplier USING (supplier_id) JOIN dim_product USING (product_id)
WHERE stock_on_hand < reorder_level

SELECT store_id, product_id, date_id, product_name, category, stock_on_hand, reorder_level,
       supplier_name, lead_time_days,
       reorder_level / 7 AS avg_daily_demand,
       ${order_quantity} AS suggested_reorder_qty,
       if(stock_on_hand < reorder_level, 'Reorder Now', 'OK') AS action
FROM (${latest_counts}) JOIN dim_supplier USING (supplier_id) JOIN dim_product USING (product_id)

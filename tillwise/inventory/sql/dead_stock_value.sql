SELECT inventory_id, date_id, store_id, product_name, category, stock_on_hand, unit_cost,
       stock_on_hand * unit_cost::DECIMAL(38, 2) AS dead_stock_value
FROM fact_inventory JOIN (${products_with_recent_units}) USING (product_id)
WHERE coalesce(recent_units, 0) < 70

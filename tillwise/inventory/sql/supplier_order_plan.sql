WITH lines AS (
    SELECT supplier.*, store_id, unit_cost, ${order_quantity} AS quantity
    FROM (${latest_counts}) JOIN dim_supplier supplier USING (supplier_id) JOIN dim_product USING (product_id)
    WHERE stock_on_hand < reorder_level
)
SELECT supplier_id, store_id, supplier_name, lead_time_days,
       count(*) AS order_lines,
       sum(quantity)::BIGINT AS order_units,
       sum(quantity * coalesce(unit_cost, 0)) AS order_cost,
       count(*) - count(unit_cost) AS uncosted_lines
FROM lines
WHERE quantity > 0
GROUP BY ALL

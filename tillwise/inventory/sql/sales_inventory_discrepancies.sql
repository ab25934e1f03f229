SELECT product_id, if(sold, 'in_sales_not_inventory', 'in_inventory_not_sales') AS discrepancy_type
FROM (SELECT DISTINCT product_id, true AS sold FROM fact_sales)
FULL JOIN (SELECT DISTINCT product_id, true AS counted FROM fact_inventory) USING (product_id)
WHERE product_id IS NOT NULL AND sold IS DISTINCT FROM counted

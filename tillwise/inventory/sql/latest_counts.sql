SELECT *
FROM fact_inventory
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date_id DESC, inventory_id DESC) = 1

SELECT product_id, product_name, category, margin_pct
FROM dim_product
ORDER BY margin_pct DESC NULLS LAST, product_id
LIMIT 10

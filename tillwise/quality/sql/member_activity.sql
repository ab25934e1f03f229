SELECT 'dim_product' AS table_name, product_id AS member_id, product_name AS member_name,
       (SELECT count(*) FROM fact_inventory WHERE product_id = member.product_id) AS stock_counts,
       (SELECT count(*) FROM fact_sales WHERE product_id = member.product_id) AS sales_rows,
       (SELECT coalesce(sum(revenue), 0) FROM fact_sales WHERE product_id = member.product_id) AS total_revenue
FROM dim_product AS member
UNION ALL
SELECT 'dim_store', store_id, store_name,
       (SELECT count(*) FROM fact_inventory WHERE store_id = member.store_id),
       (SELECT count(*) FROM fact_sales WHERE store_id = member.store_id),
       (SELECT coalesce(sum(revenue), 0) FROM fact_sales WHERE store_id = member.store_id)
FROM dim_store AS member
UNION ALL
SELECT 'dim_supplier', supplier_id, supplier_name,
       (SELECT count(*) FROM fact_inventory WHERE supplier_id = member.supplier_id), NULL, NULL
FROM dim_supplier AS member

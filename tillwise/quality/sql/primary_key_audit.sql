WITH audited (table_name, key_columns) AS (
    VALUES ('dim_date', 'date_id'), ('dim_store', 'store_id'), ('dim_supplier', 'supplier_id'),
           ('dim_product', 'product_id'), ('fact_sales', 'transaction_id'), ('fact_inventory', 'inventory_id'),
           ('fact_inventory', 'date_id,store_id,product_id')
),
keyed (key_columns, key, content) AS (
    SELECT 'date_id', date_id::VARCHAR, dim_date::VARCHAR FROM dim_date
    UNION ALL SELECT 'store_id', store_id::VARCHAR, dim_store::VARCHAR FROM dim_store
    UNION ALL SELECT 'supplier_id', supplier_id::VARCHAR, dim_supplier::VARCHAR FROM dim_supplier
    UNION ALL SELECT 'product_id', product_id::VARCHAR, dim_product::VARCHAR FROM dim_product
    UNION ALL SELECT 'transaction_id', transaction_id::VARCHAR, fact_sales::VARCHAR FROM fact_sales
    UNION ALL SELECT 'inventory_id', inventory_id::VARCHAR, fact_inventory::VARCHAR FROM fact_inventory
    UNION ALL SELECT 'date_id,store_id,product_id', date_id || ',' || store_id || ',' || product_id,
                     fact_inventory::VARCHAR FROM fact_inventory
),
keys AS (SELECT key_columns, key, count(*) AS size, count(DISTINCT content) AS variants FROM keyed GROUP BY ALL)
SELECT table_name, key_columns,
       coalesce(sum(size), 0)::BIGINT AS row_count,
       coalesce(sum(size) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       coalesce(sum(size - 1) FILTER (key IS NOT NULL), 0)::BIGINT AS duplicate_rows,
       count(key) FILTER (size > 1) AS repeated_keys,
       count(key) FILTER (variants > 1) AS conflicting_keys
FROM audited LEFT JOIN keys USING (key_columns)
GROUP BY ALL

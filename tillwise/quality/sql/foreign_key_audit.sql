WITH audited AS (
    SELECT 'fact_sales' AS child_table, unnest(['date_id', 'store_id', 'product_id']) AS child_column
    UNION ALL SELECT 'fact_inventory', unnest(['date_id', 'store_id', 'product_id', 'supplier_id'])
    UNION ALL SELECT 'dim_product', 'supplier_id'
),
children (child_table, child_column, key, is_row) AS (
    SELECT 'fact_sales', unnest(['date_id', 'store_id', 'product_id']),
           unnest([date_id::VARCHAR, store_id::VARCHAR, product_id::VARCHAR]), true
    FROM fact_sales
    UNION ALL
    SELECT 'fact_inventory', unnest(['date_id', 'store_id', 'product_id', 'supplier_id']),
           unnest([date_id::VARCHAR, store_id::VARCHAR, product_id::VARCHAR, supplier_id::VARCHAR]), true
    FROM fact_inventory
    UNION ALL SELECT 'dim_product', 'supplier_id', supplier_id::VARCHAR, true FROM dim_product
),
parents (child_column, key, is_parent) AS (
    SELECT 'date_id', date_id::VARCHAR, true FROM dim_date
    UNION ALL SELECT 'store_id', store_id::VARCHAR, true FROM dim_store
    UNION ALL SELECT 'product_id', product_id::VARCHAR, true FROM dim_product
    UNION ALL SELECT 'supplier_id', supplier_id::VARCHAR, true FROM dim_supplier
)
SELECT child_table, child_column, 'dim_' || replace(child_column, '_id', '') AS parent_table,
       count(is_row) AS row_count,
       count(is_row) - count(key) AS null_rows,
       count(key) FILTER (is_parent IS NULL) AS orphan_rows,
       count(DISTINCT key) FILTER (is_parent IS NULL) AS orphan_keys
FROM audited LEFT JOIN children USING (child_table, child_column) LEFT JOIN parents USING (child_column, key)
GROUP BY child_table, child_column

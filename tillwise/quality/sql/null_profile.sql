WITH filled AS (
    SELECT 'dim_date' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME SELECT 'dim_store' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_store
    UNION ALL BY NAME SELECT 'dim_supplier' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_supplier
    UNION ALL BY NAME SELECT 'dim_product' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_product
    UNION ALL BY NAME SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_sales
    UNION ALL BY NAME
    SELECT 'fact_inventory' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_inventory
)
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count
FROM filled UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))

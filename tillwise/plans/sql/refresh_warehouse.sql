SELECT *, 'ok' AS status
FROM (
    SELECT 'dim_date' AS table_name, 'load' AS step, count(*) AS row_count FROM dim_date
    UNION ALL SELECT 'dim_store', 'load', count(*) FROM dim_store
    UNION ALL SELECT 'dim_supplier', 'load', count(*) FROM dim_supplier
    UNION ALL SELECT 'dim_product', 'load', count(*) FROM dim_product
    UNION ALL SELECT 'fact_sales', 'load', count(*) FROM fact_sales
    UNION ALL SELECT 'fact_inventory', 'load', count(*) FROM fact_inventory
    UNION ALL SELECT 'daily_sales_agg', 'eda', count(*) FROM (${daily_sales_mart})
    UNION ALL SELECT 'store_summary', 'eda', count(*) FROM (${store_summary_mart})
    UNION ALL SELECT 'category_summary', 'eda', count(*) FROM (${category_summary_mart})
    UNION ALL SELECT 'forecast_output', 'forecast', count(*) FROM (${forecast_days})
)

SELECT object_name, if(object_name LIKE 'vw%', 'view', 'table') AS object_type, false AS is_temporary, row_count,
       if(object_name LIKE 'dim%', NULL, coalesce(units, 0))::BIGINT AS total_units
FROM (
    SELECT 'fact_sales' AS object_name, count(*) AS row_count, sum(quantity_sold) AS units FROM fact_sales
    UNION ALL SELECT 'fact_inventory', count(*), sum(stock_on_hand) FROM fact_inventory
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_store', count(*), NULL FROM dim_store
    UNION ALL SELECT 'dim_supplier', count(*), NULL FROM dim_supplier
    UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
    UNION ALL SELECT 'vw_store_performance', count(*), sum(total_units_sold) FROM (${store_performance_view})
    UNION ALL SELECT 'vw_product_profitability', count(*), sum(total_units_sold) FROM (${product_profitability_view})
    UNION ALL SELECT 'vw_reorder_alerts', count(*), sum(units_short) FROM (${reorder_alerts_view})
)

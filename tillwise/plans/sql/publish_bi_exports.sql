SELECT export_name, export_name || '.csv' AS location, header, row_count, total_revenue, total_units::BIGINT AS total_units
FROM (
    SELECT 'daily_sales_agg' AS export_name,
           'date_id,store_id,region,category,total_revenue,total_units,total_cost,transactions' AS header,
           count(*) AS row_count, coalesce(sum(total_revenue), 0) AS total_revenue,
           coalesce(sum(total_units), 0) AS total_units
    FROM (${daily_sales_mart})
    UNION ALL
    SELECT 'store_summary', 'store_id,store_name,region,store_type,total_revenue,total_profit,total_units',
           count(*), coalesce(sum(total_revenue), 0), coalesce(sum(total_units), 0)
    FROM (${store_summary_mart})
    UNION ALL
    SELECT 'category_summary', 'category,total_revenue,total_units,avg_discount',
           count(*), coalesce(sum(total_revenue), 0), coalesce(sum(total_units), 0)
    FROM (${category_summary_mart})
    UNION ALL
    SELECT 'forecast_output', 'date_id,category,forecast_revenue,forecast_lower,forecast_upper', count(*), NULL, NULL
    FROM (${forecast_days})
)

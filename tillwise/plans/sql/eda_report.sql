WITH sales AS (${enriched_sales}),
outliers AS (SELECT count(*) AS outlier_rows FROM (${revenue_outliers}))
SELECT 'quality' AS section, 'sales_rows' AS item, count(*)::DOUBLE AS value FROM sales
UNION ALL SELECT 'quality', 'inventory_rows', count(*) FROM fact_inventory
UNION ALL SELECT 'quality', 'null_values', list_sum([*COLUMNS(*)]) FROM (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (year, month, month_name, is_weekend, is_festive_season))) FROM sales
)
UNION ALL SELECT 'quality', 'duplicate_ids', count(*) - count(DISTINCT transaction_id) FROM sales
UNION ALL SELECT 'quality', 'outlier_rows', outlier_rows FROM outliers
UNION ALL SELECT 'quality', 'outlier_pct', 100 * (SELECT outlier_rows FROM outliers) / nullif(count(*), 0) FROM sales
UNION ALL SELECT 'quality', 'non_positive_quantity', count(*) FROM sales WHERE quantity_sold <= 0
UNION ALL SELECT 'quality', 'non_positive_revenue', count(*) FROM sales WHERE revenue <= 0
UNION ALL SELECT 'correlation', 'discount_quantity', nullif(corr(discount_pct, quantity_sold), 'NaN') FROM sales
UNION ALL SELECT 'category', category, coalesce(sum(revenue), 0) FROM sales WHERE category IS NOT NULL GROUP BY 2
UNION ALL SELECT 'region', region, coalesce(sum(revenue), 0) FROM sales WHERE region IS NOT NULL GROUP BY 2
UNION ALL SELECT 'month', printf('%d-%02d', year, month), coalesce(sum(revenue), 0) FROM sales GROUP BY 2
UNION ALL SELECT 'festive', is_festive_season::VARCHAR, coalesce(sum(revenue), 0) FROM sales GROUP BY 2
UNION ALL SELECT 'weekend', is_weekend::VARCHAR, avg(revenue) FROM sales GROUP BY 2

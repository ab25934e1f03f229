WITH dated AS (SELECT * FROM fact_sales WHERE date_id BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'),
reported AS (${quarter_sales}),
routes (dimension, member, direct, report) AS (
    SELECT 'region', region, revenue, NULL FROM dated JOIN dim_store USING (store_id)
    UNION ALL SELECT 'category', category, revenue, NULL FROM dated JOIN dim_product USING (product_id)
    UNION ALL SELECT 'region', region, NULL, revenue FROM reported
    UNION ALL SELECT 'category', category, NULL, revenue FROM reported
)
SELECT dimension, member,
       coalesce(sum(direct), 0) AS direct_revenue,
       coalesce(sum(report), 0) AS report_revenue,
       direct_revenue - report_revenue AS difference,
       abs(difference) < 1 AS matches
FROM routes
GROUP BY dimension, member

WITH products AS (${products_with_recent_units}),
scoped AS (
    SELECT *, quantile_cont(recent_units::DECIMAL(38, 1), 0.1) OVER (PARTITION BY scope, category) AS threshold
    FROM (
        SELECT 'all' AS scope, NULL AS category, true AS listed, recent_units FROM products
        UNION ALL SELECT 'all', NULL, NULL, NULL
        UNION ALL SELECT 'category', category, true, recent_units FROM products WHERE category IS NOT NULL
    )
)
SELECT scope, category,
       count(listed) AS products,
       count(recent_units) AS selling_products,
       min(recent_units)::BIGINT AS min_units,
       avg(recent_units) AS avg_units,
       quantile_cont(recent_units::DOUBLE, 0.1) AS p10_units,
       count(listed) FILTER (coalesce(recent_units, 0) < threshold) AS below_threshold
FROM scoped
GROUP BY ALL

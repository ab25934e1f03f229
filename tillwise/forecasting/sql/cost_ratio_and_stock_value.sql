-- The columns of the inventory plan that do not depend on the forecast.
WITH sold AS (
    SELECT category,
           sum(cost) FILTER (revenue IS NOT NULL) / nullif(sum(revenue) FILTER (cost IS NOT NULL), 0) AS cost_ratio
    FROM fact_sales JOIN dim_product USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY category
    HAVING count(DISTINCT date_id) >= 2
),
held AS (
    SELECT category, sum(stock_on_hand::BIGINT * unit_cost) AS stock_value
    FROM (${latest_counts}) JOIN dim_product USING (product_id)
    WHERE stock_on_hand > 0
    GROUP BY category
)
SELECT category, cost_ratio, coalesce(stock_value, 0) AS stock_value
FROM sold LEFT JOIN held USING (category)

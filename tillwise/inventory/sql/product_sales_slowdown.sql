WITH aged AS (
    SELECT product_id, coalesce(quantity_sold, 0) AS units, max(date_id) OVER () - date_id AS age FROM fact_sales
)
SELECT product_id,
       coalesce(sum(units) FILTER (age <= 30), 0)::BIGINT AS units_sold_30d,
       (max(age) - 30)::INT AS history_days,
       31 * sum(units) FILTER (age > 30) / history_days AS usual_units,
       CASE WHEN usual_units > 0 THEN 100 * units_sold_30d / usual_units END AS pct_of_usual
FROM aged
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING max(age) > 30

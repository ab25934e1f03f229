WITH trading AS (
    SELECT store_id, min(date_id) AS opened, max(date_id) AS closed
    FROM fact_sales
    WHERE date_id BETWEEN DATE '2022-12-01' AND DATE '2025-01-31'
    GROUP BY store_id
),
store_months AS (
    SELECT region, store_id, month,
           coalesce(sum(revenue) FILTER (year = 2023), 0) AS before,
           coalesce(sum(revenue) FILTER (year = 2024), 0) AS after,
           count(DISTINCT year) = 2 AND min(opened) <= make_date(2023, month, 1)
               AND min(closed) >= last_day(make_date(2024, month, 1)) AS in_both
    FROM fact_sales JOIN dim_store USING (store_id) JOIN dim_date USING (date_id) JOIN trading USING (store_id)
    WHERE year IN (2023, 2024)
    GROUP BY region, store_id, month
)
SELECT region,
       sum(before) AS previous_revenue,
       sum(after) AS revenue,
       100 * (revenue - previous_revenue) / nullif(previous_revenue, 0) AS growth_pct,
       count(*) FILTER (in_both) AS comparable_store_months,
       100 * sum(after - before) FILTER (in_both) / nullif(sum(before) FILTER (in_both), 0) AS like_for_like_pct
FROM store_months
GROUP BY region

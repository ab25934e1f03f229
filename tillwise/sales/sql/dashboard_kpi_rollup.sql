WITH placed AS (
    SELECT unnest(['total', 'month', 'region', 'category', 'store']) AS level,
           unnest(['all', printf('%d-%02d', year, month), region, category, store_id::VARCHAR]) AS member,
           coalesce(revenue, 0) AS revenue, coalesce(cost, 0) AS cost, coalesce(quantity_sold, 0) AS units
    FROM (${enriched_sales})
)
SELECT level, member,
       sum(revenue) AS total_revenue,
       sum(revenue) - sum(cost) AS gross_profit,
       sum(units)::BIGINT AS total_units,
       count(*) AS transactions,
       100 * sum(revenue) / (SELECT nullif(sum(revenue), 0) FROM placed WHERE level = 'total') AS revenue_share_pct,
       (rank() OVER (PARTITION BY level ORDER BY sum(revenue) DESC))::INT AS revenue_rank
FROM placed
GROUP BY level, member

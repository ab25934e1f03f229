SELECT date_id, store_id, region, category,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(quantity_sold), 0)::BIGINT AS total_units,
       coalesce(sum(cost), 0) AS total_cost,
       count(*) AS transactions
FROM (${enriched_sales})
WHERE region IS NOT NULL AND category IS NOT NULL
GROUP BY ALL

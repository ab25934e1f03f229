SELECT store_id, store_name, region, store_type,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(revenue), 0) - coalesce(sum(cost), 0) AS total_profit,
       coalesce(sum(quantity_sold), 0)::BIGINT AS total_units
FROM (${enriched_sales})
WHERE store_name IS NOT NULL AND region IS NOT NULL AND store_type IS NOT NULL
GROUP BY ALL

SELECT store_id, date_id,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(quantity_sold), 0)::BIGINT AS total_units,
       coalesce(sum(cost), 0) AS total_cost,
       count(*) AS transactions
FROM (${newest_deliveries})
WHERE store_id IS NOT NULL AND date_id IS NOT NULL
GROUP BY ALL

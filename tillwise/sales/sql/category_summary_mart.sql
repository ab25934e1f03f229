SELECT category,
       coalesce(sum(revenue), 0) AS total_revenue,
       coalesce(sum(quantity_sold), 0)::BIGINT AS total_units,
       avg(discount_pct) AS avg_discount
FROM (${enriched_sales})
WHERE category IS NOT NULL
GROUP BY ALL

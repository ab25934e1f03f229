SELECT * REPLACE (
    coalesce(revenue, 0) AS revenue, coalesce(cost, 0) AS cost, coalesce(quantity_sold, 0) AS quantity_sold
)
FROM (${enriched_sales})
WHERE date_id IN (SELECT date_id FROM dim_date WHERE (year, quarter) = (2024, 4))

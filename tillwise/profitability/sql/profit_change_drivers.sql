WITH products AS (
    SELECT store_id,
           coalesce(sum(quantity_sold) FILTER (year(date_id) = 2023), 0) AS base_units,
           coalesce(sum(revenue) FILTER (year(date_id) = 2023), 0) AS base_revenue,
           coalesce(sum(cost) FILTER (year(date_id) = 2023), 0) AS base_cost,
           coalesce(sum(quantity_sold) FILTER (year(date_id) = 2024), 0) AS units,
           coalesce(sum(revenue) FILTER (year(date_id) = 2024), 0) AS current_revenue,
           coalesce(sum(cost) FILTER (year(date_id) = 2024), 0) AS current_cost
    FROM fact_sales
    WHERE year(date_id) IN (2023, 2024) AND store_id IS NOT NULL AND product_id IS NOT NULL
      AND quantity_sold IS NOT NULL AND revenue IS NOT NULL AND cost IS NOT NULL
    GROUP BY store_id, product_id
),
restated AS (
    SELECT *, base_units > 0 AND units > 0 AS continues,
           [(sign(amount) * (((abs(amount) * 200)::HUGEINT * units + base_units) // nullif(2 * base_units, 0)))::BIGINT
                * 0.01 FOR amount IN [base_revenue, base_cost]] AS scaled
    FROM products
)
SELECT store_id,
       sum(base_revenue - base_cost) AS base_profit,
       sum(current_revenue - current_cost) AS current_profit,
       coalesce(sum(scaled[1] - scaled[2] - base_revenue + base_cost) FILTER (continues), 0) AS volume_effect,
       coalesce(sum(current_revenue - scaled[1]) FILTER (continues), 0) AS price_effect,
       coalesce(sum(scaled[2] - current_cost) FILTER (continues), 0) AS cost_effect,
       current_profit - base_profit - volume_effect - price_effect - cost_effect AS assortment_effect
FROM restated
GROUP BY store_id

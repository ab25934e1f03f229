WITH positions AS (
    SELECT store_id, product_id, reorder_level, lead_time_days
    FROM (${latest_counts}) JOIN dim_supplier USING (supplier_id)
    WHERE reorder_level IS NOT NULL AND lead_time_days >= 0
),
sales_and_idle_days AS (
    SELECT store_id, product_id, max(date_id) OVER () - date_id AS age, quantity_sold FROM fact_sales
    UNION ALL
    SELECT store_id, product_id, unnest(range(90)), 0 FROM positions
),
days AS (
    SELECT store_id, product_id, age, sum(quantity_sold) AS units FROM sales_and_idle_days WHERE age < 90 GROUP BY ALL
),
demand AS (
    SELECT store_id, product_id, avg(units) AS daily_demand, stddev_pop(units) AS daily_std_dev FROM days GROUP BY ALL
)
SELECT *,
       -- A normal variable stays under 1.645 standard deviations 95 % of the time.
       greatest(daily_demand * lead_time_days + 1.644853626951472 * daily_std_dev * sqrt(lead_time_days), 0)
           AS needed_level,
       needed_level - reorder_level AS level_gap
FROM positions JOIN demand USING (store_id, product_id)

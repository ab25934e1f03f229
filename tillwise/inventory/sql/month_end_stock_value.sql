WITH month_ends AS (
    SELECT date_id AS month_end
    FROM dim_date
    WHERE date_id = last_day(date_id) AND date_id <= (SELECT last_day(max(date_id)) FROM fact_inventory)
),
standing AS (
    SELECT *
    FROM month_ends JOIN fact_inventory ON date_id <= month_end
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month_end, store_id, product_id ORDER BY date_id DESC, inventory_id DESC) = 1
)
SELECT month_end, store_id, category,
       count(*) AS positions,
       count(*) FILTER (date_id < date_trunc('month', month_end)) AS carried_positions,
       sum(stock_on_hand)::BIGINT AS stock_units,
       coalesce(sum(stock_on_hand::DECIMAL(20, 0) * unit_cost), 0) AS stock_value
FROM standing JOIN dim_product USING (product_id)
WHERE stock_on_hand IS NOT NULL
GROUP BY ALL

WITH stock AS (
    SELECT product_id, region, store_id,
           stock_on_hand - 2 * reorder_level::BIGINT AS surplus,
           reorder_level::BIGINT - stock_on_hand AS need
    FROM (${latest_counts}) JOIN dim_store USING (store_id)
    WHERE reorder_level >= 0
),
givers AS (
    SELECT *, sum(surplus) OVER (PARTITION BY product_id, region ORDER BY surplus DESC, store_id) AS given
    FROM stock WHERE surplus > 0
),
takers AS (
    SELECT *, sum(need) OVER (PARTITION BY product_id, region ORDER BY need DESC, store_id) AS taken
    FROM stock WHERE need > 0
)
SELECT product_id, region, givers.store_id AS from_store_id, takers.store_id AS to_store_id,
       (least(given, taken) - greatest(given - givers.surplus, taken - takers.need))::BIGINT AS units
FROM givers JOIN takers USING (product_id, region)
WHERE units > 0

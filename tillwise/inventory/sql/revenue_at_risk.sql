WITH stock AS (
    SELECT store_id, stock_on_hand::BIGINT AS units, unit_price, unit_cost,
           reorder_level::BIGINT - stock_on_hand AS shortfall,
           coalesce(recent_units, 0) < 70 AND stock_on_hand > 0 AS is_dead
    FROM (${latest_counts}) JOIN (${products_with_recent_units}) USING (product_id)
)
SELECT store_id,
       count(*) AS positions,
       count(*) FILTER (shortfall > 0) AS short_positions,
       coalesce(sum(shortfall * unit_price) FILTER (shortfall > 0), 0) AS revenue_at_risk,
       count(*) FILTER (is_dead) AS dead_positions,
       coalesce(sum(units * unit_cost) FILTER (is_dead), 0) AS dead_stock_value
FROM stock
GROUP BY ALL

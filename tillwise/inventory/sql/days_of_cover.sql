WITH sold AS (
    SELECT store_id, product_id, sum(quantity_sold)::BIGINT AS units_sold_30d FROM (${recent_sales}) GROUP BY ALL
)
SELECT store_id, product_id, date_id, stock_on_hand, units_sold_30d, lead_time_days,
       units_sold_30d / 31 AS daily_velocity,
       stock_on_hand / daily_velocity AS days_of_cover,
       31 * stock_on_hand::BIGINT < units_sold_30d * lead_time_days AS at_risk
FROM (${latest_counts}) JOIN sold USING (store_id, product_id) JOIN dim_supplier USING (supplier_id)
WHERE units_sold_30d > 0 AND stock_on_hand IS NOT NULL AND lead_time_days IS NOT NULL

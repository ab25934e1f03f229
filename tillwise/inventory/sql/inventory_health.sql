SELECT date_id, region, category,
       count(*) AS snapshots,
       count(*) FILTER (stock_on_hand < reorder_level) AS alerts,
       sum(greatest(reorder_level::BIGINT - stock_on_hand, 0))::BIGINT AS units_short,
       sum(stock_on_hand) / nullif(sum(reorder_level), 0) AS stock_coverage,
       sum(stock_on_hand::BIGINT * coalesce(unit_cost, 0)) AS stock_value
FROM fact_inventory JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
WHERE date_id IS NOT NULL AND stock_on_hand IS NOT NULL AND reorder_level IS NOT NULL
GROUP BY ALL

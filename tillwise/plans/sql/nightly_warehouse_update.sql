WITH merged_products AS (SELECT * EXCLUDE (action) FROM (${merge_product_catalog})),
merged_sales AS (SELECT * EXCLUDE (action) FROM (${upsert_sales_feed})),
delivered_counts AS (
    SELECT try_cast(fields[1] AS BIGINT) AS inventory_id, try_cast(fields[2] AS DATE), try_cast(fields[3] AS BIGINT),
           try_cast(fields[4] AS BIGINT), try_cast(fields[5] AS INT), try_cast(fields[6] AS INT),
           try_cast(fields[7] AS BIGINT)
    FROM (${csv_records})
    WHERE target_table = 'fact_inventory' AND NOT is_master AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY arrived_at, line_id) = 1
),
merged_counts AS (
    SELECT * FROM fact_inventory UNION ALL SELECT * FROM delivered_counts ANTI JOIN fact_inventory USING (inventory_id)
)
SELECT store_id, category,
       count(date_id) AS mart_days,
       coalesce(sum(total_revenue), 0) AS total_revenue,
       coalesce(sum(total_units), 0)::BIGINT AS total_units,
       coalesce(sum(total_cost), 0) AS total_cost,
       coalesce(sum(transactions), 0)::BIGINT AS transactions,
       count(units_short) AS open_alerts,
       coalesce(sum(units_short), 0)::BIGINT AS units_short
FROM (
    WITH dim_product AS (FROM merged_products), fact_sales AS (FROM merged_sales), fact_inventory AS (FROM merged_counts)
    SELECT * FROM (${daily_sales_mart})
    UNION ALL BY NAME
    SELECT store_id, category, units_short FROM (${stream_reorder_alerts}) JOIN dim_product USING (product_id)
)
WHERE category IS NOT NULL
GROUP BY store_id, category

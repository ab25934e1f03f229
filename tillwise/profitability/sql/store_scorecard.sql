WITH stores AS (
    SELECT store_id, store_name, region,
           coalesce(sum(revenue), 0) AS total_revenue,
           100 * (total_revenue - coalesce(sum(cost), 0)) / nullif(total_revenue, 0) AS margin_pct
    FROM fact_sales JOIN dim_store USING (store_id)
    GROUP BY 1, 2, 3
),
stockouts AS (
    SELECT store_id, 100 * avg(if(stock_on_hand < reorder_level, 1, 0)) AS stockout_rate_pct
    FROM fact_inventory
    GROUP BY ALL
)
SELECT stores.*,
       (rank() OVER (PARTITION BY region ORDER BY total_revenue DESC))::INT AS rank_in_region,
       stockout_rate_pct,
       coalesce(
           total_revenue > median(total_revenue::DECIMAL(38, 3)) OVER () AND margin_pct::DECIMAL(38, 10) < 15, false
       ) AS high_revenue_low_margin
FROM stores LEFT JOIN stockouts USING (store_id)

SELECT supplier_name, reliability_score, lead_time_days,
       count(*) FILTER (stock_on_hand < reorder_level) AS stockout_events,
       count(*) AS total_snapshots,
       round((100 * stockout_events / total_snapshots)::DECIMAL(38, 10), 2) AS stockout_rate_pct
FROM fact_inventory JOIN dim_supplier USING (supplier_id)
GROUP BY 1, 2, 3

WITH counts AS (
    SELECT category, lead_time_days, reliability_score, (stock_on_hand < reorder_level)::INT AS stockout
    FROM fact_inventory JOIN dim_supplier USING (supplier_id) JOIN dim_product USING (product_id)
)
SELECT category,
       count(*) AS snapshots,
       avg(lead_time_days) AS avg_lead_time_days,
       100 * avg(stockout) AS stockout_rate_pct,
       nullif(corr(stockout, lead_time_days), 'NaN') AS lead_time_corr,
       nullif(corr(stockout, reliability_score), 'NaN') AS reliability_corr
FROM counts
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL

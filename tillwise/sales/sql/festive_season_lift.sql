SELECT is_festive_season, sum(revenue) AS total_revenue, count(*) AS transactions,
       round((total_revenue / transactions)::DECIMAL(38, 10), 2) AS avg_transaction_value
FROM fact_sales JOIN dim_date USING (date_id)
GROUP BY is_festive_season

SELECT is_weekend, count(*) AS transactions, sum(revenue) AS total_revenue,
       round(avg(revenue)::DECIMAL(38, 10), 2) AS avg_transaction_value
FROM fact_sales JOIN dim_date USING (date_id)
GROUP BY ALL

SELECT if(discount_pct > 0, 'Discounted', 'Full Price') AS pricing_type,
       count(*) AS transactions,
       round(avg(quantity_sold)::DECIMAL(38, 10), 2) AS avg_units_per_transaction,
       round(avg(revenue)::DECIMAL(38, 10), 2) AS avg_revenue_per_transaction
FROM fact_sales
GROUP BY ALL

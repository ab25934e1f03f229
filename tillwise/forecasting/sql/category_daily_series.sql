SELECT category, date_id,
       coalesce(sum(sale.revenue), 0) AS revenue,
       max(date_id) OVER (PARTITION BY category) - 90 AS split_date,
       if(date_id <= split_date, 'train', 'test') AS split
FROM fact_sales sale JOIN dim_product USING (product_id)
WHERE category IS NOT NULL AND date_id IS NOT NULL
GROUP BY category, date_id

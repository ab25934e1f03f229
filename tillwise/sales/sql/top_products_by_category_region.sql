SELECT category, region, product_name, sum(sale.revenue) AS revenue,
       (rank() OVER (PARTITION BY category, region ORDER BY sum(sale.revenue) DESC NULLS LAST))::INT AS rnk
FROM fact_sales sale JOIN dim_product USING (product_id) JOIN dim_store USING (store_id)
GROUP BY category, region, product_name
QUALIFY rnk <= 5

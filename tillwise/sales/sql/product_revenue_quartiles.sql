SELECT product_id, sum(revenue) AS total_revenue,
       (ntile(4) OVER (ORDER BY sum(revenue) DESC NULLS LAST, product_id NULLS LAST))::INT AS performance_quartile
FROM fact_sales
GROUP BY product_id

SELECT store_id, sum(revenue) AS total_revenue,
       (ntile(4) OVER (ORDER BY sum(revenue) DESC NULLS LAST, store_id NULLS LAST))::INT AS performance_quartile
FROM fact_sales
GROUP BY store_id

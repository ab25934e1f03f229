SELECT store_id, product_id, sum(revenue) AS total_revenue,
       (rank() OVER best_first)::INT AS revenue_rank,
       (dense_rank() OVER best_first)::INT AS dense_revenue_rank
FROM fact_sales
GROUP BY store_id, product_id
WINDOW best_first AS (PARTITION BY store_id ORDER BY sum(revenue) DESC NULLS LAST)

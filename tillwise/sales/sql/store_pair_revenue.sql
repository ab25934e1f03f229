WITH sold AS (SELECT product_id, store_id, sum(revenue) AS revenue FROM fact_sales GROUP BY ALL)
SELECT product_id, store_a, store_b, revenue_a, revenue_b, revenue_a - revenue_b AS revenue_diff
FROM sold a (product_id, store_a, revenue_a) JOIN sold b (product_id, store_b, revenue_b) USING (product_id)
WHERE store_a < store_b

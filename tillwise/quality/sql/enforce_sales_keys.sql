SELECT *,
       CASE WHEN count(*) OVER (PARTITION BY transaction_id) > 1 THEN 'conflicting_id'
            WHEN date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date) THEN 'unknown_date'
            WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store) THEN 'unknown_store'
            WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product)
                THEN 'unknown_product'
            ELSE 'accepted'
       END AS status
FROM (SELECT *, count(*) AS copies FROM fact_sales GROUP BY ALL)

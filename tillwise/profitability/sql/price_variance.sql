SELECT product_id,
       min(unit_price) AS min_price,
       max(unit_price) AS max_price,
       max_price::DECIMAL(38, 2) - min_price AS price_spread,
       round((100 * price_spread / nullif(min_price, 0))::DECIMAL(38, 10), 2) AS pct_variance
FROM fact_sales
GROUP BY product_id

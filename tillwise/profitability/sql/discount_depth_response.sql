WITH sales AS (
    SELECT product_id, category, discount_pct, quantity_sold, revenue - cost AS profit
    FROM fact_sales JOIN dim_product USING (product_id)
    WHERE category IS NOT NULL AND quantity_sold > 0 AND discount_pct >= 0 AND profit IS NOT NULL
),
full_price AS (
    SELECT product_id, avg(quantity_sold) AS usual_units, avg(profit) AS usual_profit
    FROM sales WHERE discount_pct = 0
    GROUP BY product_id
)
SELECT category,
       (5 * ceil(discount_pct * 20))::INT AS discount_up_to_pct,
       count(*) AS transactions,
       100 * sum(quantity_sold) / sum(usual_units) AS units_index,
       sum(profit) AS gross_profit,
       sum(usual_profit) AS full_price_profit
FROM sales JOIN full_price USING (product_id)
WHERE discount_pct > 0
GROUP BY ALL

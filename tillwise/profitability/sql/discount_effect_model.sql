WITH centred AS (
    SELECT category, product_id, discount_pct, quantity_sold,
           if(min(discount_pct) OVER product = max(discount_pct) OVER product,
              0, discount_pct - avg(discount_pct) OVER product) AS x,
           quantity_sold - avg(quantity_sold) OVER product AS y
    FROM fact_sales JOIN dim_product USING (product_id)
    WHERE category IS NOT NULL AND discount_pct IS NOT NULL AND quantity_sold IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
),
fitted AS (
    SELECT *, sum(x * y) OVER (PARTITION BY category) / nullif(sum(x * x) OVER (PARTITION BY category), 0) AS slope
    FROM centred
)
SELECT category,
       count(*) AS sales_rows,
       count(DISTINCT product_id) AS products,
       nullif(corr(discount_pct, quantity_sold), 'NaN') AS correlation,
       slope,
       CASE WHEN sales_rows - products > 1
            THEN sqrt(sum((y - slope * x) ** 2) / (sales_rows - products - 1) / sum(x * x))
       END AS slope_std_error
FROM fitted
GROUP BY category, slope

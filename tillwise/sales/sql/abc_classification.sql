WITH shares AS (
    SELECT product_id, sum(revenue) AS total_revenue,
           (100 * sum(sum(revenue)) OVER (ORDER BY sum(revenue) DESC NULLS LAST)
                / nullif(sum(sum(revenue)) OVER (), 0))::DECIMAL(38, 11) AS share
    FROM fact_sales
    GROUP BY product_id
)
SELECT product_id, total_revenue, round(share, 2) AS cumulative_pct,
       CASE WHEN share <= 70 THEN 'A' WHEN share <= 90 THEN 'B' ELSE 'C' END AS abc_class
FROM shares

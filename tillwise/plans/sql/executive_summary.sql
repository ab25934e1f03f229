WITH sales AS (${quarter_sales})
SELECT total_revenue, gross_profit, margin, total_units, transactions AS total_transactions,
       (SELECT region FROM sales WHERE region IS NOT NULL GROUP BY 1 ORDER BY sum(revenue) DESC, 1 LIMIT 1)
           AS top_region,
       (SELECT category FROM sales WHERE category IS NOT NULL GROUP BY 1 ORDER BY sum(revenue) DESC, 1 LIMIT 1)
           AS top_category,
       (SELECT count(*) FROM (${reorder_calculator}) WHERE action = 'Reorder Now') AS items_to_reorder
FROM (${regional_summary})
WHERE is_total

SELECT category, count(*) AS product_count, replace(replace(category, ' ', '_'), '&', 'and') AS file_label
FROM dim_product
WHERE category IS NOT NULL
GROUP BY category

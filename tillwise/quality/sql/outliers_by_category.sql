SELECT category,
       count(*) AS sales_rows,
       count(*) FILTER (cents NOT BETWEEN overall_low AND overall_high) AS global_outliers,
       coalesce(sum(revenue) FILTER (cents NOT BETWEEN overall_low AND overall_high), 0) AS global_outlier_revenue,
       own_low / 100 AS lower_bound,
       own_high / 100 AS upper_bound,
       count(*) FILTER (cents NOT BETWEEN own_low AND own_high) AS category_outliers
FROM (${sales_with_fences})
WHERE category IS NOT NULL
GROUP BY ALL

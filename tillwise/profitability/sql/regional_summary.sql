WITH sums AS (
    SELECT grouping(region) = 1 AS is_total, region,
           coalesce(sum(revenue), 0) AS total_revenue,
           coalesce(sum(cost), 0) AS total_cost,
           total_revenue - total_cost AS gross_profit,
           if(total_revenue = 0, 0, gross_profit / total_revenue) AS margin,
           coalesce(sum(quantity_sold), 0)::BIGINT AS total_units,
           count(*) AS transactions
    FROM (${quarter_sales})
    GROUP BY ROLLUP (region)
)
SELECT * REPLACE (if(is_total, 'TOTAL', region) AS region),
       if(is_total, NULL, margin::DECIMAL(38, 13) < 0.15) AS low_margin
FROM sums

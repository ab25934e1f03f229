SELECT store_name, region, store_type, category, month_name, month,
       sum(revenue) AS revenue, sum(cost) AS cost, sum(quantity_sold)::BIGINT AS units, count(*) AS transactions
FROM (${quarter_sales})
GROUP BY ALL

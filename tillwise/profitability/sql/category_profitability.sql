SELECT category,
       sum(revenue) AS total_revenue,
       sum(cost) AS total_cost,
       total_revenue - total_cost AS gross_profit,
       if(total_revenue = 0, 0, gross_profit / total_revenue) AS margin,
       sum(quantity_sold)::BIGINT AS units_sold,
       if(units_sold = 0, 0, total_revenue / units_sold) AS avg_revenue_per_unit
FROM (${quarter_sales})
GROUP BY category

SELECT category,
       if(discount_pct > 0, 'Discounted', 'Full Price') AS pricing_type,
       count(*) AS transactions,
       sum(quantity_sold::BIGINT * sale.unit_price) AS gross_revenue,
       sum(revenue) AS net_revenue,
       gross_revenue - net_revenue AS discount_given,
       100 * (net_revenue - sum(cost)) / nullif(net_revenue, 0) AS margin_pct,
       100 * (gross_revenue - sum(cost)) / nullif(gross_revenue, 0) AS undiscounted_margin_pct
FROM fact_sales sale JOIN dim_product USING (product_id)
WHERE quantity_sold IS NOT NULL AND sale.unit_price IS NOT NULL AND revenue IS NOT NULL AND cost IS NOT NULL
GROUP BY 1, 2

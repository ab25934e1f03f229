SELECT transaction_id, product_id, revenue,
       round(quantity_sold * sale.unit_price::DECIMAL(38, 2) * (1 - discount_pct), 2) AS expected_revenue,
       expected_revenue IS NOT NULL AND revenue IS DISTINCT FROM expected_revenue AS revenue_wrong,
       cost,
       quantity_sold * unit_cost::DECIMAL(38, 2) AS expected_cost,
       expected_cost IS NOT NULL AND cost IS DISTINCT FROM expected_cost AS cost_wrong
FROM fact_sales sale LEFT JOIN dim_product USING (product_id)
WHERE revenue_wrong OR cost_wrong

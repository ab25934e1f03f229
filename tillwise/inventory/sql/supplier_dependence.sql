WITH by_supplier AS (
    SELECT category, dim_supplier.supplier_id, supplier_name, lead_time_days, coalesce(sum(revenue), 0) AS amount,
           if(dim_supplier.supplier_id IS NOT NULL AND amount > 0, amount::DOUBLE, NULL) AS supplied
    FROM fact_sales JOIN dim_product USING (product_id)
    LEFT JOIN dim_supplier ON dim_supplier.supplier_id = dim_product.supplier_id
    WHERE category IS NOT NULL
    GROUP BY category, dim_supplier.supplier_id, supplier_name, lead_time_days
)
SELECT category,
       sum(amount) AS total_revenue,
       count(supplied) AS suppliers,
       sum(supplied) ** 2 / sum(supplied ** 2) AS effective_suppliers,
       first(supplier_id ORDER BY amount DESC, supplier_id) FILTER (supplied > 0) AS top_supplier_id,
       first(supplier_name ORDER BY amount DESC, supplier_id) FILTER (supplied > 0) AS top_supplier_name,
       100 * max(supplied) / nullif(total_revenue, 0) AS top_supplier_pct,
       100 * coalesce(sum(amount) FILTER (lead_time_days >= 10), 0) / nullif(total_revenue, 0) AS slow_supplier_pct,
       100 * coalesce(sum(amount) FILTER (supplier_id IS NULL), 0) / nullif(total_revenue, 0) AS unassigned_pct
FROM by_supplier
GROUP BY category

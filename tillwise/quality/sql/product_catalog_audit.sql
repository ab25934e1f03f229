SELECT product_id, product_name,
       upper(replace(left(category, 4), 'ß', 'SS')) || '-' AS expected_prefix,
       expected_prefix IS NOT NULL AND starts_with(product_name, expected_prefix) IS NOT true AS name_wrong,
       unit_cost,
       round(unit_price::DECIMAL(38, 2) * (1 - margin_pct), 2) AS expected_unit_cost,
       expected_unit_cost IS NOT NULL AND unit_cost IS DISTINCT FROM expected_unit_cost AS cost_wrong
FROM dim_product
WHERE name_wrong OR cost_wrong

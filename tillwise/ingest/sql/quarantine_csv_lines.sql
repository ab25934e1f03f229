SELECT line_id, target_table, file_name, line_no, line_text, reason
FROM (${csv_records})
WHERE target_table IN ('fact_sales', 'fact_inventory', 'dim_product') AND NOT is_master AND reason IS NOT NULL

SELECT table_name,
       count(line_id) - count(reason) AS loaded_rows,
       count(reason) AS rejected_rows,
       coalesce(sum(len(fields) - list_count(fields)) FILTER (reason IS NULL), 0)::BIGINT AS null_fields
FROM unnest(['dim_date', 'dim_store', 'dim_supplier', 'dim_product', 'fact_sales', 'fact_inventory']) star (table_name)
LEFT JOIN (${csv_records}) ON target_table = table_name
GROUP BY ALL

SELECT file_name,
       count(*) - count(reason) AS loaded_rows,
       count(reason) AS rejected_rows,
       coalesce(sum(try_cast(fields[8] AS DECIMAL(18, 2))) FILTER (reason IS NULL), 0) AS total_revenue
FROM (${csv_records})
WHERE target_table = 'fact_sales' AND NOT is_master
GROUP BY ALL

SELECT * FROM fact_sales WHERE date_id >= (SELECT max(date_id) - 30 FROM fact_sales)

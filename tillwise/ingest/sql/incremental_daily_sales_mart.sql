WITH merged AS (${upsert_sales_feed})
SELECT * FROM (WITH fact_sales AS (SELECT * FROM merged) ${daily_sales_mart})

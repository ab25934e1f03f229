WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(date_id)), 1, 1), make_date(year(max(date_id) + 90), 12, 31), INTERVAL 1 DAY
    ))::DATE AS date_id
    FROM (SELECT date_id FROM fact_sales UNION SELECT date_id FROM fact_inventory UNION SELECT date_id FROM sales_feed)
)
SELECT date_id,
       day(date_id)::INT AS day,
       month(date_id)::INT AS month,
       monthname(date_id) AS month_name,
       quarter(date_id)::INT AS quarter,
       year(date_id)::INT AS year,
       dayname(date_id) AS day_of_week,
       (isodow(date_id) > 5)::INT AS is_weekend,
       (month(date_id) IN (10, 11))::INT AS is_festive_season,
       (month(date_id) IN (4, 5, 6))::INT AS is_summer,
       (month(date_id) IN (6, 7))::INT AS is_back_to_school
FROM days ANTI JOIN dim_date USING (date_id)

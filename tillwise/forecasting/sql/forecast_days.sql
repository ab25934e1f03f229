-- The category and day of every row of the backtest forecast.
WITH training AS (
    SELECT category, date_id
    FROM (${category_daily_series})
    WHERE split = 'train'
    QUALIFY count(*) OVER (PARTITION BY category) >= 2
)
SELECT * FROM training
UNION ALL
SELECT category, max(date_id) + unnest(generate_series(1, 90))::INT FROM training GROUP BY category

WITH series AS (${category_daily_series}),
errors AS (
    SELECT now.category, now.revenue, abs(now.revenue - coalesce(earlier.revenue, 0)) AS error
    FROM series now LEFT JOIN series earlier ON earlier.category = now.category AND earlier.date_id = now.date_id - 364
    WHERE now.split = 'test'
),
scores AS (
    SELECT category,
           count(*) AS holdout_days,
           sum(error) AS absolute_error,
           count(nullif(revenue, 0)) AS scored_days,
           round(avg(100 * error / abs(nullif(revenue, 0)))::DECIMAL(38, 10), 2) AS mape
    FROM errors
    GROUP BY ALL
)
SELECT *, round((avg(mape) OVER ())::DECIMAL(38, 10), 2) AS average_mape FROM scores

WITH months AS (
    SELECT year, month, sum(revenue) AS monthly_revenue,
           lag(sum(revenue)) OVER (ORDER BY year, month) AS prev_month_revenue
    FROM fact_sales JOIN dim_date USING (date_id)
    GROUP BY year, month
)
SELECT *, round((100 * monthly_revenue / nullif(prev_month_revenue, 0) - 100)::DECIMAL(38, 10), 2) AS mom_growth_pct
FROM months

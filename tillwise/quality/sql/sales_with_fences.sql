-- Counted in cents, quartiles and fences are exact even as floating-point numbers.
WITH quartered AS (
    SELECT *, (revenue::DECIMAL(38, 2) * 100)::HUGEINT::DOUBLE AS cents,
           quantile_cont(cents, [0.25, 0.75]) OVER () AS overall,
           quantile_cont(cents, [0.25, 0.75]) OVER (PARTITION BY category) AS own
    FROM (${enriched_sales})
    WHERE revenue IS NOT NULL
)
SELECT *,
       2.5 * overall[1] - 1.5 * overall[2] AS overall_low, 2.5 * overall[2] - 1.5 * overall[1] AS overall_high,
       2.5 * own[1] - 1.5 * own[2] AS own_low, 2.5 * own[2] - 1.5 * own[1] AS own_high
FROM quartered

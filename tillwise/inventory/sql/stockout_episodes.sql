WITH counts AS (
    SELECT *, stock_on_hand < reorder_level AS is_short
    FROM fact_inventory
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date_id IS NOT NULL AND is_short IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id, date_id ORDER BY inventory_id DESC) = 1
),
short AS (
    SELECT *, (
        SELECT min(later.date_id) FROM counts later
        WHERE later.store_id = counts.store_id AND later.product_id = counts.product_id
          AND later.date_id > counts.date_id AND NOT later.is_short
    ) AS restocked_date
    FROM counts
    WHERE is_short
)
SELECT store_id, product_id, restocked_date,
       min(date_id) AS first_short_date,
       max(date_id) AS last_short_date,
       count(*) AS short_counts,
       max(reorder_level::BIGINT - stock_on_hand) AS max_units_short,
       (restocked_date - min(date_id))::INT AS days_short
FROM short
GROUP BY store_id, product_id, restocked_date

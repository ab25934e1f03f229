WITH counts AS (
    SELECT *
    FROM fact_inventory
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND date_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id, date_id ORDER BY inventory_id DESC) = 1
),
periods AS (
    SELECT store_id, product_id, lag(date_id) OVER in_order AS from_date, date_id AS to_date,
           lag(stock_on_hand) OVER in_order AS opening_stock, stock_on_hand AS closing_stock
    FROM counts
    WHERE stock_on_hand IS NOT NULL
    WINDOW in_order AS (PARTITION BY store_id, product_id ORDER BY date_id)
    QUALIFY from_date IS NOT NULL
),
sold AS (
    SELECT periods.*, coalesce(sum(quantity_sold), 0)::BIGINT AS units_sold
    FROM periods LEFT JOIN fact_sales AS sale
      ON sale.store_id = periods.store_id AND sale.product_id = periods.product_id
     AND date_id > from_date AND date_id <= to_date
    GROUP BY ALL
)
SELECT sold.*,
       greatest(units_sold + closing_stock - opening_stock, 0) AS implied_receipts,
       greatest(-units_sold - closing_stock + opening_stock, 0) AS missing_units,
       (missing_units * unit_cost)::DECIMAL(38, 2) AS missing_value
FROM sold LEFT JOIN dim_product USING (product_id)

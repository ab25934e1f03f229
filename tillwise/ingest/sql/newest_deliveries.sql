SELECT * EXCLUDE (delivery_id, file_name, arrived_at)
FROM sales_feed
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, delivery_id DESC) = 1

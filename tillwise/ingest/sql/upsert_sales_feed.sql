SELECT *, 'kept' AS action FROM fact_sales ANTI JOIN sales_feed USING (transaction_id)
UNION ALL
SELECT *, if(transaction_id IN (SELECT transaction_id FROM fact_sales), 'updated', 'inserted')
FROM (${newest_deliveries})

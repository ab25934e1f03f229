SELECT transaction_id, date_id, store_id, product_id, category, revenue,
       if(cents < overall_low, 'low', 'high') AS side,
       overall_low / 100 AS lower_bound,
       overall_high / 100 AS upper_bound
FROM (${sales_with_fences})
WHERE cents NOT BETWEEN overall_low AND overall_high

SELECT transaction_id::VARCHAR AS transaction_key, customer_id::VARCHAR AS customer_key, c.country, segment, total_usd
FROM booked_sales
JOIN customer_rows AS c USING (customer_id)

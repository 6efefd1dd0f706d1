SELECT
    transaction_id::VARCHAR AS transaction_key,
    customer_id::VARCHAR AS customer_key,
    strftime(transaction_date, '%Y%m%d')::INT AS date_key,
    country,
    quantity,
    unit_price_usd,
    total_usd
FROM booked_sales

SELECT
    transaction_id::VARCHAR AS transaction_key,
    customer_id::VARCHAR AS customer_key,
    strftime(transaction_date, '%Y%m%d')::INT AS date_key,
    total_local_currency,
    code AS currency,
    usd_conv_rate,
    total_local_currency * usd_conv_rate AS total_usd_equivalent,
    s.country
FROM booked_sales AS s
JOIN currencies USING (currency_key)

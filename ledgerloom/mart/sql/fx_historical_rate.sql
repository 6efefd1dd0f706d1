SELECT
    transaction_id::VARCHAR AS transaction_key,
    date_key,
    total_local_currency,
    usd_conv_rate,
    total_local_currency * usd_conv_rate AS total_usd
FROM booked_sales AS s
JOIN fx_rates AS r ON r.currency_key = s.currency_key AND date_key = strftime(transaction_date, '%Y%m%d')::INT

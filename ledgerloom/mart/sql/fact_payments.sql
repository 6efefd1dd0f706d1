SELECT
    payment_id::VARCHAR AS payment_key,
    transaction_id::VARCHAR AS transaction_key,
    strftime(payment_date, '%Y%m%d')::INT AS payment_date_key,
    payment_method,
    amount_usd
FROM booked_payments

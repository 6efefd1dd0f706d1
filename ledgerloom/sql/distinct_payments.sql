-- The payment feed without exact copies, its date read and its label cleaned.
SELECT * REPLACE (
    try_cast(regexp_extract(payment_date, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS payment_date,
    upper(trim(payment_method, ' ')) AS payment_method
)
FROM (SELECT DISTINCT * REPLACE (nullif(amount_usd, 'NaN') AS amount_usd) FROM src_payments)

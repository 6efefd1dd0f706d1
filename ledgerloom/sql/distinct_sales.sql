-- The sales feed without exact copies, its date read and its label cleaned. NaN means missing.
SELECT * REPLACE (
    try_cast(regexp_extract(transaction_date, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS transaction_date,
    upper(trim(country, ' ')) AS country
)
FROM (
    SELECT DISTINCT * REPLACE (
        nullif(quantity, 'NaN') AS quantity,
        nullif(unit_price_usd, 'NaN') AS unit_price_usd,
        nullif(total_usd, 'NaN') AS total_usd,
        nullif(total_local_currency, 'NaN') AS total_local_currency
    )
    FROM src_transactions
)

WITH entries AS (
    SELECT * EXCLUDE (dated), strftime(dated, '%Y%m%d')::INT AS date_key
    FROM (
        SELECT 'sale' AS kind, transaction_id AS id, transaction_date AS dated, currency_key, total_local_currency
        FROM booked_sales
        UNION ALL
        SELECT 'payment', payment_id, payment_date, currency_key, total_local_currency FROM remitted_payments
    )
),
present AS (
    SELECT *
    FROM currencies
    WHERE usd_conv_rate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY currency_key ORDER BY last_updated_at DESC NULLS LAST, usd_conv_rate DESC
    ) = 1
)
SELECT
    kind,
    id::VARCHAR AS row_key,
    e.date_key,
    e.currency_key,
    total_local_currency,
    coalesce(q.usd_conv_rate, c.usd_conv_rate) AS applied_conv_rate,
    CASE
        WHEN q.usd_conv_rate IS NOT NULL THEN 'historical'
        WHEN c.usd_conv_rate IS NOT NULL THEN 'current'
    END AS rate_source,
    total_local_currency * applied_conv_rate AS total_usd_normalized
FROM entries AS e
ASOF LEFT JOIN final_quotes AS q ON q.currency_key = e.currency_key AND e.date_key >= q.date_key
LEFT JOIN present AS c ON c.currency_key = e.currency_key

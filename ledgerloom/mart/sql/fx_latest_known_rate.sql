SELECT
    transaction_id,
    s.currency_key,
    s.date_key,
    total_local_currency,
    q.date_key AS rate_date_key,
    usd_conv_rate,
    total_local_currency * usd_conv_rate AS converted_usd
FROM (SELECT *, strftime(transaction_date, '%Y%m%d')::INT AS date_key FROM booked_sales) AS s
ASOF LEFT JOIN final_quotes AS q ON q.currency_key = s.currency_key AND s.date_key >= q.date_key

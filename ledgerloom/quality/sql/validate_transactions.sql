WITH without_copies AS (
    SELECT DISTINCT * REPLACE (
        nullif(quantity, 'NaN') AS quantity,
        nullif(unit_price_usd, 'NaN') AS unit_price_usd,
        nullif(total_usd, 'NaN') AS total_usd,
        nullif(total_local_currency, 'NaN') AS total_local_currency
    )
    FROM src_transactions
),
after_totals AS (SELECT * FROM without_copies QUALIFY total_usd >= 0 OR count(*) FILTER (total_usd < 0) OVER () = 0),
after_prices AS (
    SELECT * FROM after_totals QUALIFY unit_price_usd >= 0 OR count(*) FILTER (unit_price_usd < 0) OVER () = 0
)
SELECT * REPLACE (try_cast(regexp_extract(transaction_date, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS transaction_date)
FROM after_prices
QUALIFY quantity >= 0 OR count(*) FILTER (quantity < 0) OVER () = 0

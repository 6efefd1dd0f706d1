-- The subscription feed without exact copies, its dates read and its labels cleaned.
SELECT * REPLACE (
    try_cast(regexp_extract(start_date, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS start_date,
    try_cast(regexp_extract(end_date, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS end_date,
    upper(trim(plan, ' ')) AS plan,
    upper(trim(status, ' ')) AS status
)
FROM (SELECT DISTINCT * REPLACE (nullif(monthly_price_usd, 'NaN') AS monthly_price_usd) FROM src_subscriptions)

SELECT *, NULL::TIMESTAMP AS updated_at
FROM distinct_subscriptions
ANTI JOIN subscription_updates USING (subscription_id)
WHERE subscription_id IS NOT NULL
UNION ALL
SELECT
    subscription_id,
    customer_id,
    upper(trim(plan, ' ')),
    try_cast(regexp_extract(start_date, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE),
    try_cast(regexp_extract(end_date, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE),
    upper(trim(status, ' ')),
    nullif(monthly_price_usd, 'NaN'),
    updated_at
FROM subscription_updates
QUALIFY NOT is_deleted AND row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC, update_id DESC) = 1

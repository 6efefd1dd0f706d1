-- A term without an end has neither date key.
SELECT
    subscription_id::VARCHAR AS subscription_key,
    customer_id::VARCHAR AS customer_key,
    if(end_date IS NULL, NULL, strftime(least(start_date, end_date), '%Y%m%d')::INT) AS start_date_key,
    if(end_date IS NULL, NULL, strftime(greatest(start_date, end_date), '%Y%m%d')::INT) AS end_date_key,
    plan,
    status,
    monthly_price_usd
FROM booked_subscriptions

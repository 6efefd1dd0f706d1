-- The subscriptions that count, free ones included.
SELECT * FROM distinct_subscriptions WHERE subscription_id IS NOT NULL AND monthly_price_usd >= 0

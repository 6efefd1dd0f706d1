SELECT plan, count(*) AS subscriptions, round(sum(monthly_price_usd), 2) AS mrr_usd
FROM merge_subscriptions
WHERE status = 'ACTIVE'
    AND monthly_price_usd >= 0
    AND (start_date <= DATE '2025-05-01') <> (coalesce(end_date, DATE 'infinity') <= DATE '2025-05-01')
GROUP BY plan

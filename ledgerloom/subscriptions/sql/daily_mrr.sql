SELECT
    date_day,
    plan,
    count(*) AS subscriptions,
    count(*) FILTER (isinf(ends)) AS open_ended,
    round(sum(monthly_price_usd), 2) AS mrr_usd
FROM subscription_terms
JOIN year_days ON starts <= date_day AND date_day < ends
WHERE status = 'ACTIVE'
GROUP BY date_day, plan

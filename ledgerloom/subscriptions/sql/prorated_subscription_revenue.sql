SELECT
    month_start,
    plan,
    count(*) FILTER (date_day IN (starts, month_start)) AS subscriptions,
    count(*) AS running_days,
    sum(monthly_price_usd / day(last_day(month_start))) AS earned_usd
FROM subscription_terms
JOIN year_days ON starts <= date_day AND date_day < ends
GROUP BY month_start, plan

WITH customer_months AS (
    SELECT
        month_start,
        round(sum(if(starts <= earlier AND earlier < ends, monthly_price_usd, 0)), 2) AS was,
        round(sum(if(starts <= month_start AND month_start < ends, monthly_price_usd, 0)), 2) AS became
    FROM (SELECT month_start, (month_start - INTERVAL 1 YEAR)::DATE AS earlier FROM year_months)
    JOIN subscription_terms ON starts <= month_start AND customer_id IS NOT NULL
    GROUP BY month_start, customer_id
)
SELECT
    month_start,
    count(*) AS customers,
    count(*) FILTER (became > 0) AS retained_customers,
    round(sum(was), 2) AS year_ago_usd,
    round(sum(became), 2) AS now_usd,
    sum(became) / sum(was) AS net_retention,
    sum(least(was, became)) / sum(was) AS gross_retention
FROM customer_months
WHERE was > 0
GROUP BY month_start

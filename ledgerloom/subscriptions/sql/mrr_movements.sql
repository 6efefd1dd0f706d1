WITH customer_months AS (
    SELECT
        month_start,
        round(sum(if(starts <= earlier AND earlier < ends, monthly_price_usd, 0)), 2) AS was,
        round(sum(if(starts <= month_start AND month_start < ends, monthly_price_usd, 0)), 2) AS became
    FROM (SELECT month_start, (month_start - INTERVAL 1 MONTH)::DATE AS earlier FROM year_months)
    LEFT JOIN subscription_terms ON starts <= month_start AND customer_id IS NOT NULL
    GROUP BY month_start, customer_id
)
SELECT
    month_start,
    sum(was) AS opening_usd,
    sum(if(was = 0, became, 0)) AS new_usd,
    sum(if(was > 0 AND became > was, became - was, 0)) AS expansion_usd,
    sum(if(became > 0 AND became < was, was - became, 0)) AS contraction_usd,
    sum(if(became = 0, was, 0)) AS churn_usd,
    sum(became) AS closing_usd,
    count(*) FILTER (was > 0 AND became = 0) AS churned_customers
FROM customer_months
GROUP BY month_start

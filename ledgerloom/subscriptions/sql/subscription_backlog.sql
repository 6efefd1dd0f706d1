-- Each term is laid out month by month, and earns in each by the days that it runs there.
WITH term_months AS (
    SELECT *, unnest(range(DATE '2025-01-01', ends, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT row_number() OVER () AS term, * FROM subscription_terms)
    WHERE status = 'ACTIVE' AND starts < ends AND isfinite(ends)
),
earnings AS (
    SELECT
        *,
        greatest(least(ends, last_day(month_start) + 1) - greatest(starts, month_start), 0) AS days,
        monthly_price_usd * days / day(last_day(month_start)) AS usd
    FROM term_months
)
SELECT
    plan,
    count(DISTINCT term) AS subscriptions,
    sum(if(year(month_start) = 2025, usd, 0)) AS within_year_usd,
    sum(if(year(month_start) > 2025, usd, 0)) AS later_usd,
    max(ends) AS last_end_date
FROM earnings
GROUP BY plan

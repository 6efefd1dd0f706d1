SELECT
    country,
    month_start,
    round(sum(earned), 2) AS revenue_usd,
    round(sum(spent), 2) AS spend_usd,
    round(sum(earned - spent), 2) AS fcf_usd,
    round(sum(sum(earned - spent)) OVER (PARTITION BY country ORDER BY month_start), 2) AS ytd_fcf_usd
FROM (
    SELECT country, month_start, total_usd AS earned, 0 AS spent FROM year_sales
    UNION ALL SELECT country, month_start, 0, amount_usd FROM year_expenses
)
GROUP BY country, month_start

SELECT
    date_day,
    round(sum(earned), 2) AS revenue_usd,
    round(sum(spent), 2) AS spend_usd,
    round(sum(sum(earned - spent)) OVER (ORDER BY date_day), 2) AS balance_usd
FROM (
    SELECT transaction_date AS date_day, total_usd AS earned, 0 AS spent FROM year_sales
    UNION ALL SELECT expense_date, 0, amount_usd FROM year_expenses
)
GROUP BY date_day

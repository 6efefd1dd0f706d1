SELECT
    category,
    sum(amount_usd) AS total,
    count(DISTINCT (month_start, country)) AS transacciones,
    round_even(100 * sum(amount_usd) / sum(sum(amount_usd)) OVER (), 2) AS pct
FROM year_expenses
WHERE category IS NOT NULL
GROUP BY category

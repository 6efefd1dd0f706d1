WITH paid AS (
    SELECT 'Q' || quarter(expense_date) AS quarter, category, provider, count(*) AS expenses, sum(amount_usd) AS usd
    FROM year_expenses
    WHERE provider IS NOT NULL
    GROUP BY ALL
)
SELECT
    quarter,
    category,
    (row_number() OVER (PARTITION BY quarter, category ORDER BY round(usd, 2) DESC, provider))::INT AS position,
    provider,
    expenses,
    round(usd, 2) AS spend_usd,
    round(usd, 2) / sum(usd) OVER (PARTITION BY quarter, category) AS share
FROM paid
QUALIFY position <= 10

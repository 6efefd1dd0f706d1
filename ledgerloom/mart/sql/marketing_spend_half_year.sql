SELECT 'MARKETING' AS categoria, sum(amount_usd) AS total_gastos_usd
FROM year_expenses
WHERE category = 'MARKETING' AND expense_date <= DATE '2024-06-30'

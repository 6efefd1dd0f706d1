SELECT
    *,
    lag(expense_id) OVER invoice AS previous_expense_id,
    (expense_date - lag(expense_date) OVER invoice)::INT AS days_apart
FROM (
    SELECT DISTINCT expense_id, expense_date, upper(trim(provider, ' ')) AS provider, amount_usd
    FROM booked_expenses
    WHERE provider IS NOT NULL AND expense_date IS NOT NULL
)
WINDOW invoice AS (PARTITION BY provider, amount_usd ORDER BY expense_date, expense_id)
QUALIFY previous_expense_id <> expense_id AND days_apart <= 7

SELECT
    expense_id::VARCHAR AS expense_key,
    strftime(expense_date, '%Y%m%d')::INT AS date_key,
    provider,
    category,
    amount_usd,
    country
FROM booked_expenses

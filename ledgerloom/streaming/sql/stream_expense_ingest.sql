SELECT
    expense_id,
    strftime(expense_date, '%Y%m%d')::INT AS date_key,
    * EXCLUDE (expense_id, expense_date),
    CASE WHEN expense_id IS NULL THEN 'no_id' WHEN amount_usd > 0 THEN 'loaded' ELSE 'bad_amount' END AS outcome
FROM distinct_expenses

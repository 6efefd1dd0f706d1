-- The expenses that count.
SELECT * FROM distinct_expenses WHERE expense_id IS NOT NULL AND amount_usd > 0

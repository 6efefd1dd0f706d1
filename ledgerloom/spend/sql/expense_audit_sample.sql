SELECT
    running_cents,
    expense_id,
    expense_date,
    amount_cents,
    running_cents // 2500000 - (running_cents - amount_cents) // 2500000 AS hits
FROM (
    SELECT
        *,
        (sum(amount_cents) OVER (ORDER BY expense_date, expense_id, amount_cents ROWS UNBOUNDED PRECEDING))::BIGINT
            AS running_cents
    FROM (SELECT *, round(amount_usd * 100)::BIGINT AS amount_cents FROM year_expenses)
)
WHERE hits > 0

-- The expense feed without exact copies, its date read and its labels cleaned.
SELECT * REPLACE (
    try_cast(regexp_extract(expense_date, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS expense_date,
    upper(trim(category, ' ')) AS category,
    upper(trim(country, ' ')) AS country
)
FROM (SELECT DISTINCT * REPLACE (nullif(amount_usd, 'NaN') AS amount_usd) FROM src_expenses)

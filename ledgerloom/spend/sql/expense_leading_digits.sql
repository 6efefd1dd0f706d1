WITH amounts AS (
    SELECT category, left(round(amount_usd * 100)::BIGINT::VARCHAR, 1)::INT AS leading_digit FROM year_expenses
),
counts AS (
    SELECT category, digit::INT AS digit, count(*) FILTER (leading_digit = digit) AS expenses, count(*) AS n
    FROM amounts, range(1, 10) AS digits(digit)
    WHERE leading_digit > 0
    GROUP BY ALL
)
SELECT
    category,
    digit,
    expenses,
    expenses / n AS share,
    log10(1 + 1 / digit) AS expected_share,
    (share - expected_share) / sqrt(expected_share * (1 - expected_share) / n) AS z_score
FROM counts

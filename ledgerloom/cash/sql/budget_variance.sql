WITH lines AS (
    SELECT
        upper(trim(kind, ' ')) AS kind,
        try_cast(regexp_extract(budget_month, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS dated,
        upper(trim(country, ' ')) AS country,
        upper(trim(category, ' ')) AS category,
        0 AS actual,
        planned_usd AS planned
    FROM (SELECT DISTINCT * FROM budget_lines)
    WHERE budget_line_id IS NOT NULL AND nullif(planned_usd, 'NaN') >= 0
    UNION ALL
    SELECT 'REVENUE', transaction_date, country, NULL, total_usd, 0 FROM booked_sales
    UNION ALL
    SELECT 'SPEND', expense_date, country, category, amount_usd, 0 FROM booked_expenses
)
SELECT
    kind,
    date_trunc('month', dated)::DATE AS month_start,
    country,
    if(kind = 'SPEND', category, NULL) AS category,
    round(sum(actual), 2) AS actual_usd,
    round(sum(planned), 2) AS budget_usd,
    round(actual_usd - budget_usd, 2) AS variance_usd,
    100 * variance_usd / nullif(budget_usd, 0) AS variance_pct
FROM lines
WHERE kind IN ('REVENUE', 'SPEND') AND year(dated) = 2024
GROUP BY 1, 2, 3, 4

WITH written AS (
    SELECT 'country' AS column_name, country AS spelling FROM src_transactions
    UNION ALL SELECT 'payment_method', payment_method FROM src_payments
    UNION ALL SELECT unnest(['category', 'country']), unnest([category, country]) FROM src_expenses
    UNION ALL SELECT unnest(['area', 'country']), unnest([area, country]) FROM src_employees
    UNION ALL SELECT unnest(['plan', 'status']), unnest([plan, status]) FROM src_subscriptions
    UNION ALL
    SELECT unnest(['country', 'acquisition_channel', 'segment']), unnest([country, acquisition_channel, segment])
    FROM src_customers
),
counted AS (
    SELECT column_name, upper(trim(spelling, ' ')) AS label, count(*) AS row_count FROM written GROUP BY ALL
)
SELECT
    *,
    first(label) OVER (
        PARTITION BY column_name, regexp_replace(strip_accents(label), '\s', '', 'g') ORDER BY row_count DESC, label
    ) AS usual_label
FROM counted
QUALIFY label <> usual_label

WITH billed AS (SELECT transaction_id, round(sum(total_usd), 2) AS usd FROM booked_sales GROUP BY transaction_id),
paid AS (
    SELECT transaction_id, round(sum(amount_usd), 2) AS usd, count(*) AS payments, max(payment_date) AS latest
    FROM booked_payments
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT
    transaction_id,
    coalesce(billed.usd, 0) AS billed_usd,
    coalesce(paid.usd, 0) AS paid_usd,
    coalesce(payments, 0) AS payments,
    latest AS last_payment_date,
    CASE
        WHEN billed.usd IS NULL THEN 'orphan'
        WHEN paid.usd IS NULL THEN 'unpaid'
        WHEN paid.usd < billed.usd THEN 'short'
        WHEN paid.usd > billed.usd THEN 'overpaid'
        ELSE 'paid'
    END AS status
FROM billed
FULL JOIN paid USING (transaction_id)

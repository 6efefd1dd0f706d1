-- The payments that count.
SELECT * FROM distinct_payments WHERE payment_id IS NOT NULL AND amount_usd > 0

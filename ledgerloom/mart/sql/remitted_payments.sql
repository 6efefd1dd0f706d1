-- The payments that count, with the currency and amount in which each was made.
SELECT *
FROM booked_payments
LEFT JOIN (
    SELECT DISTINCT payment_id, currency_key, nullif(total_local_currency, 'NaN') AS total_local_currency
    FROM payment_remittances
) USING (payment_id)

SELECT
    month_start,
    payment_method,
    count(*) AS payments,
    sum(amount_usd) AS collected_usd,
    count(sold) AS matched,
    list(payment_date - sold ORDER BY payment_date - sold NULLS LAST)[(matched * 50 + 99) // 100]::INT AS median_days,
    list(payment_date - sold ORDER BY payment_date - sold NULLS LAST)[(matched * 90 + 99) // 100]::INT AS p90_days
FROM booked_payments
JOIN year_days ON date_day = payment_date
LEFT JOIN (SELECT transaction_id, min(transaction_date) AS sold FROM booked_sales GROUP BY ALL) USING (transaction_id)
GROUP BY month_start, payment_method

SELECT
    s.transaction_id,
    s.received_at AS sale_received_at,
    total_usd,
    payment_id,
    p.received_at AS payment_received_at,
    amount_usd
FROM booked_sales AS s
LEFT JOIN booked_payments AS p
    ON p.transaction_id = s.transaction_id
    AND p.received_at BETWEEN s.received_at - INTERVAL 7 DAY AND s.received_at + INTERVAL 60 DAY

SELECT
    transaction_id,
    customer_id,
    transaction_date,
    quantity,
    unit_price_usd,
    total_usd,
    total_usd - quantity * unit_price_usd AS difference_usd
FROM booked_sales
WHERE abs(difference_usd) >= 0.015

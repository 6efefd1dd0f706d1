WITH billed AS (
    SELECT
        transaction_id,
        min(customer_id) AS customer_id,
        DATE '2024-12-31' - min(transaction_date) AS days_old,
        sum(total_usd) AS usd
    FROM booked_sales
    WHERE transaction_date <= DATE '2024-12-31'
    GROUP BY transaction_id
),
paid AS (
    SELECT transaction_id, sum(amount_usd) AS usd
    FROM booked_payments
    WHERE payment_date <= DATE '2024-12-31'
    GROUP BY transaction_id
)
SELECT
    customer_id,
    count(*) AS open_sales,
    sum(if(days_old <= 30, balance, 0)) AS days_0_30_usd,
    sum(if(days_old BETWEEN 31 AND 60, balance, 0)) AS days_31_60_usd,
    sum(if(days_old BETWEEN 61 AND 90, balance, 0)) AS days_61_90_usd,
    sum(if(days_old > 90, balance, 0)) AS over_90_usd
FROM (
    SELECT customer_id, days_old, round(billed.usd - coalesce(paid.usd, 0), 2) AS balance
    FROM billed
    LEFT JOIN paid USING (transaction_id)
)
WHERE balance > 0
GROUP BY customer_id

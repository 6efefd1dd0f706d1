WITH billed AS (
    SELECT transaction_id, min(transaction_date) AS sold_on, DATE '2024-12-31' - sold_on AS age, sum(total_usd) AS usd
    FROM booked_sales
    WHERE transaction_date <= DATE '2024-12-31'
    GROUP BY transaction_id
),
balances AS (
    SELECT
        bracket,
        age,
        age BETWEEN youngest AND oldest AS is_in_bracket,
        round(usd - coalesce(sum(amount_usd), 0), 2) AS owed_now,
        round(usd - coalesce(sum(amount_usd) FILTER (payment_date - sold_on <= 180), 0), 2) AS owed_at_last,
        round(usd - coalesce(sum(amount_usd) FILTER (payment_date - sold_on < youngest), 0), 2) AS owed_on_entry
    FROM (
        VALUES ('days_0_30', 0, 30), ('days_31_60', 31, 60), ('days_61_90', 61, 90), ('over_90', 91, 179),
            ('lost', 180, 9999999)
    ) AS brackets(bracket, youngest, oldest)
    LEFT JOIN billed AS b ON true
    LEFT JOIN (SELECT * FROM booked_payments WHERE payment_date <= DATE '2024-12-31') USING (transaction_id)
    GROUP BY bracket, youngest, oldest, b.transaction_id, age, usd
)
SELECT
    bracket,
    sum(if(is_in_bracket, greatest(owed_now, 0), 0)) AS open_usd,
    if(
        bracket = 'lost',
        1,
        sum(greatest(owed_at_last, 0)) FILTER (age >= 180)
            / nullif(sum(greatest(owed_on_entry, 0)) FILTER (age >= 180), 0)
    ) AS loss_rate,
    open_usd * loss_rate AS allowance_usd
FROM balances
GROUP BY bracket

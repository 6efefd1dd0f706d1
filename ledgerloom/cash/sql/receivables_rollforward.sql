WITH entries AS (
    SELECT transaction_id, transaction_date AS booked_on, total_usd AS billed, total_usd AS usd FROM booked_sales
    UNION ALL
    SELECT transaction_id, payment_date, 0, -amount_usd FROM booked_payments
),
balances AS (
    SELECT
        month_start,
        round(sum(if(booked_on < month_start, usd, 0)), 2) AS opening,
        sum(if(booked_on >= month_start, billed, 0)) AS billed,
        round(coalesce(sum(usd), 0), 2) AS closing
    FROM year_months
    LEFT JOIN entries ON booked_on <= last_day(month_start)
    GROUP BY month_start, transaction_id
)
SELECT
    month_start,
    round(sum(greatest(opening, 0)), 2) AS opening_usd,
    round(sum(billed), 2) AS billed_usd,
    round(sum(greatest(opening, 0) + billed - greatest(closing, 0)), 2) AS collected_usd,
    round(sum(greatest(closing, 0)), 2) AS closing_usd,
    round(sum(greatest(-closing, 0)), 2) AS unapplied_usd,
    closing_usd / nullif(billed_usd, 0) * day(last_day(month_start)) AS days_sales_outstanding
FROM balances
GROUP BY month_start

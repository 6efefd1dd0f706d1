SELECT
    feed,
    CASE
        WHEN copy_number > 1 THEN 'repeat'
        WHEN id IS NULL THEN 'no_id'
        WHEN (first_amount > 0) IS NOT TRUE THEN 'bad_amount'
        WHEN feed = 'src_transactions' AND (second_amount >= 0 AND third_amount >= 0) IS NOT TRUE THEN 'bad_amount'
        WHEN dated IS NULL THEN 'no_date'
        WHEN year(dated) <> 2024 THEN 'outside_calendar'
        ELSE 'reported'
    END AS outcome,
    count(*) AS row_count,
    coalesce(sum(abs(first_amount)), 0) AS gross_usd
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY feed, cells) AS copy_number,
        coalesce(cells['transaction_date'], cells['payment_date'], cells['expense_date']) AS written,
        try_cast(regexp_extract(written, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS dated
    FROM delivered_rows
    WHERE feed IN ('src_transactions', 'src_payments', 'src_expenses')
)
GROUP BY feed, outcome

SELECT
    date_trunc('hour', arrival) AS hour_start,
    count(*) AS row_count,
    count(*) - count(DISTINCT cells) AS repeats,
    count(*) FILTER (id IS NULL OR customer_id IS NULL) AS missing_ids,
    count(*) FILTER (first_amount < 0 OR second_amount < 0 OR third_amount < 0) AS negative_amounts,
    count(*) FILTER (dated IS NULL) AS bad_dates,
    count(*) FILTER (arrival::DATE - dated > 2) AS late_rows
FROM (
    SELECT
        *,
        cells['received_at']::TIMESTAMP AS arrival,
        try_cast(regexp_extract(cells['transaction_date'], '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS dated
    FROM delivered_rows
    WHERE feed = 'src_transactions'
)
GROUP BY hour_start

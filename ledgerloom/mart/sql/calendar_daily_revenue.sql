SELECT
    date_day,
    strftime(date_day, '%Y%m%d')::INT AS date_key,
    year(date_day)::INT AS year,
    'Q' || quarter(date_day) AS quarter,
    month(date_day)::INT AS month,
    day(date_day)::INT AS day,
    (sum((isodow(date_day) = 1)::INT) OVER (ORDER BY date_day))::INT AS week_of_year,
    (isodow(date_day) > 5)::INT AS is_weekend,
    count(transaction_id) AS total_transacciones,
    coalesce(sum(total_usd), 0) AS ingresos_usd
FROM year_days
LEFT JOIN booked_sales ON transaction_date = date_day
GROUP BY date_day

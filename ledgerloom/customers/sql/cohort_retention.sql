SELECT
    joined.month_start AS cohort_month,
    (month(m.month_start) - month(joined.month_start))::INT AS months_since,
    count(DISTINCT c.customer_id) AS cohort_size,
    count(DISTINCT s.customer_id) AS buyers,
    coalesce(sum(total_usd), 0) AS revenue_usd,
    buyers / cohort_size AS retention
FROM customer_profiles AS c
JOIN year_days AS joined ON date_day = registration_date
JOIN year_months AS m ON m.month_start >= joined.month_start
LEFT JOIN year_sales AS s ON s.customer_id = c.customer_id AND s.month_start = m.month_start
GROUP BY joined.month_start, m.month_start

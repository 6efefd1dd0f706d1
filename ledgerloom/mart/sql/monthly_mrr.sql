-- A month's first day is within a term when exactly one of its two dates has been reached.
SELECT
    year(month_start)::INT AS anio,
    month(month_start)::INT AS mes,
    country AS pais,
    plan,
    count(DISTINCT subscription_id) AS total_suscripciones,
    sum(monthly_price_usd) AS mrr_usd
FROM booked_subscriptions
JOIN customer_rows USING (customer_id)
JOIN year_months ON (start_date <= month_start) <> (end_date <= month_start)
WHERE status = 'ACTIVE'
GROUP BY month_start, country, plan

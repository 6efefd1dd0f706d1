-- Rows are per month, although only the quarter is shown.
SELECT
    year(month_start)::INT AS anio,
    'Q' || quarter(month_start) AS trimestre,
    country AS pais,
    acquisition_channel,
    count(customer_id) AS nuevos_clientes
FROM customer_rows
JOIN year_days ON date_day = registration_date
GROUP BY month_start, country, acquisition_channel

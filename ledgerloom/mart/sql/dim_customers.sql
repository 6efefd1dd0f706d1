SELECT
    customer_id::VARCHAR AS customer_key,
    country,
    acquisition_channel,
    segment,
    strftime(registration_date, '%Y%m%d')::INT AS registration_date_key
FROM customer_rows

-- Customer rows that differ once cleaned. One id may have several.
SELECT DISTINCT
    customer_id,
    upper(trim(country, ' ')) AS country,
    upper(trim(acquisition_channel, ' ')) AS acquisition_channel,
    upper(trim(segment, ' ')) AS segment,
    try_cast(regexp_extract(registration_date, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS registration_date
FROM src_customers

-- One row per customer id, with the least value that its rows have in each column.
SELECT
    customer_id,
    min(country) AS country,
    min(acquisition_channel) AS acquisition_channel,
    min(segment) AS segment,
    min(registration_date) AS registration_date
FROM customer_rows
WHERE customer_id IS NOT NULL
GROUP BY customer_id

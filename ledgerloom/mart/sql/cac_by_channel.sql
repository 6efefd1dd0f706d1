SELECT
    2024 AS anio,
    acquisition_channel,
    count(customer_id) AS nuevos_clientes,
    round(budget / nullif(count(acquisition_channel) OVER (), 0) / nullif(count(customer_id), 0), 2) AS cac_usd
FROM (
    SELECT *, (SELECT sum(amount_usd) FROM year_expenses WHERE category = 'MARKETING') AS budget
    FROM customer_rows
)
WHERE year(registration_date) = 2024 AND budget IS NOT NULL
GROUP BY acquisition_channel, budget

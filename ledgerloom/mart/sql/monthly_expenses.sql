SELECT
    year(month_start)::INT AS anio,
    month(month_start)::INT AS mes,
    country AS pais,
    category,
    sum(amount_usd) AS gastos_usd
FROM year_expenses
GROUP BY month_start, country, category

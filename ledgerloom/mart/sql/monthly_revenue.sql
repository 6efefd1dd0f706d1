SELECT
    year(month_start)::INT AS anio,
    month(month_start)::INT AS mes,
    country AS pais,
    count(*) AS total_transacciones,
    sum(total_usd) AS ingresos_usd
FROM year_sales
GROUP BY month_start, country

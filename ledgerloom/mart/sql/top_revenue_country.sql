SELECT country AS pais, 2024 AS anio, sum(total_usd) AS total_ingresos
FROM year_sales
GROUP BY country
ORDER BY round(total_ingresos, 2) DESC, country NULLS LAST
LIMIT 1

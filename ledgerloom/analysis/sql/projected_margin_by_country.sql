WITH sums AS (
    SELECT 'revenue' AS kind, country, month_start, sum(total_usd) AS y FROM year_sales GROUP BY ALL
    UNION ALL SELECT 'spend', country, month_start, sum(amount_usd) FROM year_expenses GROUP BY ALL
),
lines AS (
    SELECT kind, country, max(month_start) AS latest, count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM (SELECT *, row_number() OVER (PARTITION BY kind, country ORDER BY month_start) - 1 AS x FROM sums)
    GROUP BY kind, country
    HAVING n >= 3 AND country IS NOT NULL
),
continued AS (
    SELECT *, a + b * (n - 1 + ahead) AS on_line, if(on_line < 0.000001, 0, on_line) AS forecast
    FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM lines)
)
SELECT
    country AS pais,
    (latest + to_months(ahead))::DATE AS periodo,
    max(forecast) FILTER (kind = 'revenue') AS ingresos_forecast,
    max(forecast) FILTER (kind = 'spend') AS gastos_forecast,
    ingresos_forecast - gastos_forecast AS margen_usd
FROM continued
GROUP BY pais, periodo
HAVING ingresos_forecast IS NOT NULL

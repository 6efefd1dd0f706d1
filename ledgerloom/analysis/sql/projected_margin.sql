SELECT
    periodo,
    max(forecast_usd) FILTER (series = 'ingresos') AS ingresos_forecast,
    max(forecast_usd) FILTER (series = 'gastos') AS gastos_forecast,
    max(forecast_usd) FILTER (series = 'mrr') AS mrr_forecast,
    round(ingresos_forecast - gastos_forecast, 2) AS margen_usd,
    if(ingresos_forecast = 0, 0, round(100 * margen_usd / ingresos_forecast, 1)) AS margen_pct
FROM monthly_forecast
GROUP BY periodo
HAVING ingresos_forecast IS NOT NULL

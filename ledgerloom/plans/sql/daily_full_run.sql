SELECT series, periodo, 'actual' AS kind, value_usd FROM monthly_series
UNION ALL
SELECT series, periodo, 'forecast', forecast_usd FROM monthly_forecast

SELECT '2024-12' AS periodo, * EXCLUDE (anio, mes)
FROM monthly_free_cash_flow
WHERE mes = 12

SELECT series, make_date(anio, mes, 1) AS periodo, sum(usd) AS value_usd
FROM (
    SELECT 'ingresos' AS series, anio, mes, ingresos_usd AS usd FROM monthly_revenue
    UNION ALL SELECT 'gastos', anio, mes, gastos_usd FROM monthly_expenses
    UNION ALL SELECT 'mrr', anio, mes, mrr_usd FROM monthly_mrr
)
GROUP BY series, anio, mes

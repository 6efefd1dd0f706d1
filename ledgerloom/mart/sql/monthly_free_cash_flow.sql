SELECT anio, mes, earned AS ingresos_usd, spent AS gastos_usd, earned - spent AS fcf_usd
FROM (
    SELECT anio, mes, coalesce(sum(ingresos_usd), 0) AS earned, coalesce(sum(gastos_usd), 0) AS spent
    FROM (SELECT * FROM monthly_revenue UNION ALL BY NAME SELECT * FROM monthly_expenses)
    GROUP BY anio, mes
)

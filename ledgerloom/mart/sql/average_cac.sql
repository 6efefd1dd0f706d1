SELECT anio, round(avg(cac_usd::DECIMAL(30, 2))) AS cac_promedio_usd
FROM cac_by_channel
GROUP BY anio

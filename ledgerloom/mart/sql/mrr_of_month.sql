SELECT '2024-08' AS periodo, sum(mrr_usd) FILTER (mes = 8) AS mrr_total_usd
FROM monthly_mrr

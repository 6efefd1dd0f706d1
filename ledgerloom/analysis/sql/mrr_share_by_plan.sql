SELECT
    plan,
    sum(mrr_usd) AS mrr_total,
    sum(total_suscripciones)::BIGINT AS suscripciones,
    round_even(100 * sum(mrr_usd) / nullif(sum(sum(mrr_usd)) OVER (), 0), 2) AS pct
FROM monthly_mrr
WHERE plan IS NOT NULL
GROUP BY plan

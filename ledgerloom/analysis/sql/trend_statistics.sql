-- An exact half cent goes to the even one; the inner rounding removes the noise of the sums.
SELECT
    series,
    round_even(round(avg(value_usd) * 100, 4), 0) / 100 AS media_mensual,
    round(max(value_usd), 2) AS max_mensual,
    round(min(value_usd), 2) AS min_mensual,
    coalesce(round(100 * (arg_max(value_usd, periodo) / nullif(arg_min(value_usd, periodo), 0) - 1), 1), 0)
        AS cambio_total_pct,
    CASE
        WHEN count(*) FILTER (earlier = 0 AND value_usd > 0) = 0
        THEN round(stddev_samp(100 * (value_usd / nullif(earlier, 0) - 1)), 1)
    END AS volatilidad_pct,
    count(*) AS n_periodos
FROM (SELECT *, lag(value_usd) OVER (PARTITION BY series ORDER BY periodo) AS earlier FROM monthly_series)
GROUP BY series
HAVING count(*) >= 2

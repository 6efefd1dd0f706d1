WITH sums AS (
    SELECT
        country,
        month(month_start) AS mes,
        sum(total_usd) AS y,
        row_number() OVER (PARTITION BY country ORDER BY month_start) - 1 AS x
    FROM year_sales
    WHERE country IS NOT NULL
    GROUP BY country, month_start
),
origins AS (
    SELECT o.*, regr_slope(past.y, past.x) AS b, regr_intercept(past.y, past.x) AS a
    FROM sums AS o
    JOIN sums AS past ON past.country = o.country AND past.x <= o.x
    WHERE o.x >= 2
    GROUP BY ALL
)
SELECT
    o.country,
    horizon,
    count(*)::INT AS forecasts,
    avg(abs(greatest(a + b * (o.x + horizon), 0) - coalesce(actual.y, 0))) AS mae_usd,
    avg(abs(o.y - coalesce(actual.y, 0))) AS naive_mae_usd
FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM origins) AS o
LEFT JOIN sums AS actual ON actual.country = o.country AND actual.mes = o.mes + horizon
WHERE o.mes + horizon <= 12
GROUP BY o.country, horizon

-- An exact half cent goes to the even one; the inner rounding removes the noise of the sums.
WITH lines AS (
    SELECT
        series,
        max(periodo) AS latest,
        count(*) AS n,
        regr_slope(value_usd, x) AS b,
        regr_intercept(value_usd, x) AS a
    FROM (SELECT *, row_number() OVER (PARTITION BY series ORDER BY periodo) - 1 AS x FROM monthly_series)
    GROUP BY series
    HAVING n >= 3
)
SELECT
    series,
    (latest + to_months(ahead))::DATE AS periodo,
    n::INT AS n_periodos,
    round_even(round(greatest(a + b * (n - 1 + ahead), 0) * 100, 4), 0) / 100 AS forecast_usd
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM lines)

WITH sums AS (
    SELECT
        customer_id,
        month_start,
        sum(total_usd) AS y,
        row_number() OVER (PARTITION BY customer_id ORDER BY month_start) - 1 AS x
    FROM year_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, month_start
),
lines AS (
    SELECT customer_id, max(month_start) AS latest, count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM sums
    GROUP BY customer_id
    HAVING n >= 3
)
SELECT
    customer_id,
    (latest + to_months(ahead))::DATE AS periodo,
    n::INT AS n_periodos,
    if(a + b * (n - 1 + ahead) < 0.000001, 0, a + b * (n - 1 + ahead)) AS forecast_usd
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM lines)

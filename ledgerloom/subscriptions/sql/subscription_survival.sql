WITH seen AS (
    SELECT
        plan,
        (least(ends, DATE '2024-12-31') - starts)::INT AS days,
        status = 'CANCELLED' AND ends <= DATE '2024-12-31' AS was_cancelled
    FROM subscription_terms
    WHERE starts < ends AND starts < DATE '2024-12-31'
),
steps AS (
    SELECT
        plan,
        days,
        (SELECT count(*) FROM seen AS o WHERE o.plan IS NOT DISTINCT FROM s.plan AND o.days >= s.days) AS at_risk,
        count(*) AS cancelled
    FROM seen AS s
    WHERE was_cancelled
    GROUP BY plan, days
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY plan ORDER BY days) AS survival
FROM steps

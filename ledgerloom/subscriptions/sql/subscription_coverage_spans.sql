WITH held AS (
    SELECT
        customer_id,
        starts,
        ends,
        row_number() OVER (ORDER BY customer_id, starts, ends) AS turn,
        (
            SELECT count(*) FROM subscription_terms AS other
            WHERE other.customer_id = t.customer_id AND other.starts <= t.starts AND t.starts < other.ends
        ) AS at_once
    FROM subscription_terms AS t
    WHERE customer_id IS NOT NULL AND starts < ends
),
marked AS (
    SELECT *, (starts <= max(ends) OVER earlier) IS NOT TRUE AS follows_gap
    FROM held
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    customer_id,
    min(starts) AS span_start,
    nullif(max(ends), DATE 'infinity') AS span_end,
    count(*) AS subscriptions,
    max(at_once) AS peak
FROM (SELECT *, sum(follows_gap::INT) OVER (ORDER BY turn) AS span FROM marked)
GROUP BY customer_id, span

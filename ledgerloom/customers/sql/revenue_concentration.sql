WITH ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(usd) OVER ranking AS so_far, sum(usd) OVER () AS whole
    FROM (SELECT customer_id, sum(total_usd)::DECIMAL(30, 2) AS usd FROM year_sales GROUP BY customer_id)
    WHERE customer_id IS NOT NULL
    WINDOW ranking AS (ORDER BY usd DESC, customer_id)
)
SELECT
    customer_id,
    usd::DOUBLE AS revenue_usd,
    position,
    so_far / whole AS cumulative_share,
    CASE WHEN so_far - usd < 0.80 * whole THEN 'A' WHEN so_far - usd < 0.95 * whole THEN 'B' ELSE 'C' END AS tier
FROM ranked

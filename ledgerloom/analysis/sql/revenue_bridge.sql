WITH sold AS (
    SELECT
        if(quantity > 0, product_id, NULL) AS product,
        date_trunc('month', transaction_date)::DATE AS sold_in,
        (sold_in + INTERVAL 1 MONTH)::DATE AS month_after,
        sum(quantity) AS units,
        sum(total_usd) AS usd
    FROM booked_sales
    GROUP BY ALL
)
SELECT
    coalesce(b.sold_in, a.month_after) AS month_start,
    coalesce(sum(a.usd), 0) AS previous_usd,
    coalesce(sum((b.units - a.units) * a.usd / a.units) FILTER (a.product = b.product), 0) AS volume_usd,
    coalesce(sum((b.usd / b.units - a.usd / a.units) * b.units) FILTER (a.product = b.product), 0) AS price_usd,
    coalesce(sum(b.usd) FILTER (a.usd IS NULL AND b.product IS NOT NULL), 0) AS new_products_usd,
    coalesce(-sum(a.usd) FILTER (b.usd IS NULL AND a.product IS NOT NULL), 0) AS dropped_products_usd,
    coalesce(sum(b.usd) FILTER (b.product IS NULL), 0) - coalesce(sum(a.usd) FILTER (a.product IS NULL), 0)
        AS unassigned_usd,
    coalesce(sum(b.usd), 0) AS revenue_usd
FROM sold AS a
FULL JOIN sold AS b ON b.sold_in = a.month_after AND b.product IS NOT DISTINCT FROM a.product
WHERE year(month_start) = 2024
GROUP BY month_start

WITH effective AS (
    SELECT customer_id, updated_at, upper(trim(segment, ' ')) AS segment
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1
)
SELECT
    month_start,
    if(updated_at IS NULL, c.segment, u.segment) AS segment,
    count(*) AS sales,
    sum(total_usd) AS revenue_usd
FROM year_sales AS s
ASOF LEFT JOIN effective AS u ON u.customer_id = s.customer_id AND transaction_date::TIMESTAMP >= updated_at
LEFT JOIN customer_profiles AS c ON c.customer_id = s.customer_id
GROUP BY ALL

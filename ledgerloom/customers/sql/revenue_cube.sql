SELECT
    grouping(quarter, country, segment)::INT AS totalled,
    quarter,
    country,
    segment,
    count(*) AS sales,
    count(DISTINCT customer_id) AS buyers,
    sum(total_usd) AS revenue_usd
FROM (
    SELECT s.*, 'Q' || quarter(transaction_date) AS quarter, segment
    FROM year_sales AS s
    LEFT JOIN customer_profiles USING (customer_id)
)
GROUP BY CUBE (quarter, country, segment)
HAVING count(*) > 0

WITH won AS (
    SELECT * FROM customer_profiles WHERE year(registration_date) = 2024 AND acquisition_channel IS NOT NULL
),
payback AS (
    SELECT
        acquisition_channel,
        m.month_start,
        (SELECT coalesce(sum(amount_usd), 0) FROM year_expenses WHERE category = 'MARKETING')
            / (SELECT count(DISTINCT acquisition_channel) FROM won) AS cost_usd,
        coalesce(sum(total_usd), 0) AS cumulative_revenue_usd
    FROM won
    JOIN year_months AS m ON year(m.month_start) = year(registration_date)
    LEFT JOIN year_sales AS s ON s.customer_id = won.customer_id AND s.month_start <= m.month_start
    GROUP BY acquisition_channel, m.month_start
)
SELECT *, cumulative_revenue_usd / nullif(cost_usd, 0) AS recovered FROM payback

WITH current_rates AS (
    SELECT currency_key, first(usd_conv_rate ORDER BY last_updated_at DESC NULLS LAST, usd_conv_rate DESC) AS rate
    FROM currencies
    WHERE usd_conv_rate IS NOT NULL
    GROUP BY currency_key
)
SELECT
    month_start,
    currency_key,
    count(*) AS sales,
    sum(total_local_currency) AS local_total,
    sum(total_usd) AS booked_usd,
    local_total * rate AS revalued_usd,
    revalued_usd / booked_usd AS ratio
FROM year_sales
LEFT JOIN current_rates USING (currency_key)
WHERE currency_key IS NOT NULL AND total_local_currency IS NOT NULL
GROUP BY month_start, currency_key, rate

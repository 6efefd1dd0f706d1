WITH customer_months AS (
    SELECT
        customer_id,
        round(sum(if(starts <= earlier AND earlier < ends, monthly_price_usd, 0)), 2) AS was,
        round(sum(if(starts <= month_start AND month_start < ends, monthly_price_usd, 0)), 2) AS became
    FROM (SELECT month_start, (month_start - INTERVAL 1 MONTH)::DATE AS earlier FROM year_months)
    JOIN subscription_terms ON starts <= month_start
    GROUP BY month_start, customer_id
),
channels AS (
    SELECT
        acquisition_channel,
        count(*) AS customer_months,
        count(*) FILTER (became = 0) AS churned,
        avg(was) AS average_mrr_usd
    FROM customer_months
    JOIN customer_profiles USING (customer_id)
    WHERE was > 0 AND acquisition_channel IS NOT NULL
    GROUP BY acquisition_channel
)
SELECT
    channels.*,
    churned / customer_months AS churn_rate,
    average_mrr_usd / nullif(churn_rate, 0) AS lifetime_value_usd,
    cac_usd,
    lifetime_value_usd / nullif(cac_usd, 0) AS ltv_to_cac
FROM channels
LEFT JOIN cac_by_channel USING (acquisition_channel)

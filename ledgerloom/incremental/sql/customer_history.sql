WITH states AS (
    SELECT customer_id, country, segment, NULL::TIMESTAMP AS valid_from FROM customer_profiles
    UNION ALL
    SELECT customer_id, upper(trim(country, ' ')), upper(trim(segment, ' ')), updated_at
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT *
    FROM states
    QUALIFY [country, segment] IS DISTINCT FROM
        lag([country, segment]) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    customer_id,
    (row_number() OVER in_time)::INT AS version,
    country,
    segment,
    valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)

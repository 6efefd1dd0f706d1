-- A model's failed_checks is null if it is skipped.
WITH raw_models AS (
    SELECT table_name AS model, count(*) FILTER (failures > 0) AS failed_checks
    FROM check_source_tables
    GROUP BY table_name
),
failing AS (
    SELECT DISTINCT table_name FROM check_unique_keys
    UNION ALL SELECT table_name FROM check_not_null WHERE failures > 0
    UNION ALL SELECT table_name FROM check_relationships
    WHERE failures > 0
        AND (parent = 'dim_calendar' OR (SELECT failed_checks FROM raw_models WHERE model = 'src_customers') = 0)
),
mart_models AS (
    SELECT name AS model, if(failed_checks = 0, count(table_name), NULL) AS failed_checks
    FROM (
        SELECT *, replace(model, 'src', if(model IN ('src_customers', 'src_employees'), 'dim', 'fact')) AS name
        FROM raw_models
    )
    LEFT JOIN failing ON table_name = name
    GROUP BY name, failed_checks
),
view_models AS (
    SELECT name AS model, if(bool_and(failed_checks IS NOT DISTINCT FROM 0), 0, NULL) AS failed_checks
    FROM (
        VALUES
            ('monthly_revenue', ['fact_transactions']),
            ('monthly_expenses', ['fact_expenses']),
            ('new_customers_by_channel', ['dim_customers']),
            ('monthly_mrr', ['fact_subscriptions', 'dim_customers']),
            ('monthly_free_cash_flow', ['fact_transactions', 'fact_expenses']),
            ('cac_by_channel', ['fact_expenses', 'dim_customers'])
    ) AS lineage(name, made_from)
    JOIN mart_models ON list_contains(made_from, model)
    GROUP BY name
)
SELECT
    model,
    CASE WHEN failed_checks IS NULL THEN 'skipped' WHEN failed_checks > 0 THEN 'failed' ELSE 'passed' END AS status,
    failed_checks::INT AS failed_checks
FROM (SELECT * FROM raw_models UNION ALL SELECT * FROM mart_models UNION ALL SELECT * FROM view_models)

SELECT 'dim_customers' AS table_name, *
FROM (SELECT count(*) - count(COLUMNS(['customer_key', 'country'])) FROM dim_customers)
UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_employees', *
FROM (SELECT count(*) - count(COLUMNS(['employee_key', 'salary_usd'])) FROM dim_employees)
UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_expenses', *
FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (provider, country))) FROM fact_expenses)
UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_payments', *
FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (transaction_key))) FROM fact_payments)
UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_subscriptions', *
FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (end_date_key))) FROM fact_subscriptions)
UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_transactions', *
FROM (SELECT count(*) - count(COLUMNS(*)) FROM fact_transactions)
UNPIVOT (failures FOR column_name IN (COLUMNS(*)))

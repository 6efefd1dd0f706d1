SELECT table_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'fact_transactions' AS table_name, transaction_key AS key_value FROM fact_transactions
    UNION ALL SELECT 'fact_payments', payment_key FROM fact_payments
    UNION ALL SELECT 'fact_expenses', expense_key FROM fact_expenses
    UNION ALL SELECT 'fact_subscriptions', subscription_key FROM fact_subscriptions
    UNION ALL SELECT 'dim_customers', customer_key FROM dim_customers
    UNION ALL SELECT 'dim_employees', employee_key FROM dim_employees
)
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING count(*) > 1

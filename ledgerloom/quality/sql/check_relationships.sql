WITH strays AS (
    SELECT 'fact_transactions' AS table_name, 'date_key' AS column_name, list(date_key::VARCHAR) AS found
    FROM fact_transactions WHERE date_key // 10000 <> 2024
    UNION ALL SELECT 'fact_expenses', 'date_key', list(date_key::VARCHAR)
    FROM fact_expenses WHERE date_key // 10000 <> 2024
    UNION ALL SELECT 'fact_payments', 'payment_date_key', list(payment_date_key::VARCHAR)
    FROM fact_payments WHERE payment_date_key // 10000 <> 2024
    UNION ALL SELECT 'fact_subscriptions', 'start_date_key', list(start_date_key::VARCHAR)
    FROM fact_subscriptions WHERE start_date_key // 10000 <> 2024
    UNION ALL SELECT 'fact_transactions', 'customer_key', list(customer_key)
    FROM fact_transactions ANTI JOIN dim_customers USING (customer_key)
    UNION ALL SELECT 'fact_subscriptions', 'customer_key', list(customer_key)
    FROM fact_subscriptions ANTI JOIN dim_customers USING (customer_key)
)
SELECT
    table_name,
    column_name,
    if(column_name = 'customer_key', 'dim_customers', 'dim_calendar') AS parent,
    coalesce(list_count(found), 0) AS failures,
    coalesce(list_unique(found), 0)::BIGINT AS missing_values
FROM strays

SELECT
    'fact_transactions' AS table_name,
    count(*) AS row_count,
    count(DISTINCT transaction_id) AS key_count,
    sum(total_usd) AS amount_usd
FROM booked_sales
UNION ALL SELECT 'fact_payments', count(*), count(DISTINCT payment_id), sum(amount_usd) FROM booked_payments
UNION ALL SELECT 'fact_expenses', count(*), count(DISTINCT expense_id), sum(amount_usd) FROM booked_expenses
UNION ALL SELECT 'fact_subscriptions', count(*), count(DISTINCT subscription_id), sum(monthly_price_usd)
FROM booked_subscriptions
UNION ALL SELECT 'dim_customers', count(*), count(DISTINCT customer_id), NULL FROM customer_rows
UNION ALL SELECT 'dim_employees', count(*), count(DISTINCT employee_id), sum(salary_usd) FROM employee_rows
UNION ALL SELECT 'dim_calendar', count(*), count(DISTINCT date_day), NULL FROM year_days

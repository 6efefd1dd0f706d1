-- Every row of the six feeds in one shape: its id, its amounts in order of validation, and all its cells as text.
WITH feeds AS (
    SELECT 'src_transactions' AS feed, to_json(t) AS cells, transaction_id AS id, customer_id,
        total_usd AS first_amount, unit_price_usd AS second_amount, quantity AS third_amount
    FROM src_transactions AS t
    UNION ALL SELECT 'src_payments', to_json(t), payment_id, NULL, amount_usd, NULL, NULL FROM src_payments AS t
    UNION ALL SELECT 'src_expenses', to_json(t), expense_id, NULL, amount_usd, NULL, NULL FROM src_expenses AS t
    UNION ALL SELECT 'src_customers', to_json(t), customer_id, NULL, NULL, NULL, NULL FROM src_customers AS t
    UNION ALL SELECT 'src_employees', to_json(t), employee_id, NULL, salary_usd, NULL, NULL FROM src_employees AS t
    UNION ALL SELECT 'src_subscriptions', to_json(t), subscription_id, NULL, monthly_price_usd, NULL, NULL
    FROM src_subscriptions AS t
)
SELECT
    feed,
    replace(cells, '":NaN', '":null')::JSON::MAP(VARCHAR, VARCHAR) AS cells,
    id,
    customer_id,
    nullif(first_amount, 'NaN') AS first_amount,
    nullif(second_amount, 'NaN') AS second_amount,
    nullif(third_amount, 'NaN') AS third_amount
FROM feeds

SELECT
    transaction_id,
    customer_id,
    strftime(transaction_date, '%Y%m%d')::INT AS date_key,
    country,
    quantity,
    unit_price_usd,
    total_usd,
    received_at
FROM distinct_sales
WHERE transaction_id IS NOT NULL
QUALIFY total_usd > 0 AND quantity >= 0 AND unit_price_usd >= 0 AND 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at DESC, total_usd DESC NULLS LAST, quantity DESC NULLS LAST, unit_price_usd DESC NULLS LAST,
        customer_id DESC NULLS LAST, transaction_date DESC NULLS LAST, country DESC NULLS LAST
)

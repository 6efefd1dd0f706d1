WITH paid AS (
    SELECT *, strftime(sale_date, '%Y%m%d')::INT AS sale_key, strftime(payment_date, '%Y%m%d')::INT AS payment_key
    FROM remitted_payments
    LEFT JOIN (
        SELECT transaction_id, currency_key, min(transaction_date) AS sale_date FROM booked_sales GROUP BY ALL
    ) USING (transaction_id, currency_key)
)
SELECT
    payment_id,
    transaction_id,
    p.currency_key,
    total_local_currency,
    sale_date,
    payment_date,
    at_sale.usd_conv_rate AS sale_rate,
    at_payment.usd_conv_rate AS payment_rate,
    total_local_currency * (payment_rate - sale_rate) AS fx_result_usd
FROM paid AS p
ASOF LEFT JOIN final_quotes AS at_sale ON at_sale.currency_key = p.currency_key AND sale_key >= at_sale.date_key
ASOF LEFT JOIN final_quotes AS at_payment
    ON at_payment.currency_key = p.currency_key AND payment_key >= at_payment.date_key

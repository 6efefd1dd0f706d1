-- The sales that count.
SELECT *
FROM distinct_sales
WHERE transaction_id IS NOT NULL AND total_usd > 0 AND quantity >= 0 AND unit_price_usd >= 0

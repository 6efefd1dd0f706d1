SELECT 'Q1' AS trimestre, sum((customer_id IS NOT NULL)::INT)::BIGINT AS nuevos_clientes
FROM customer_rows
WHERE registration_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'

SELECT
    employee_id::VARCHAR AS employee_key,
    area,
    salary_usd,
    country,
    strftime(hire_date, '%Y%m%d')::INT AS hire_date_key
FROM employee_rows

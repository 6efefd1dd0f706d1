-- Salaried employees' rows that differ once cleaned.
SELECT DISTINCT
    employee_id,
    upper(trim(area, ' ')) AS area,
    salary_usd,
    upper(trim(country, ' ')) AS country,
    try_cast(regexp_extract(hire_date, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS hire_date
FROM src_employees
WHERE employee_id IS NOT NULL AND nullif(salary_usd, 'NaN') > 0

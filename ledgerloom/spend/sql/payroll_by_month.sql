SELECT
    month_start,
    country,
    area,
    count(*) AS headcount,
    count(*) FILTER (hire_date >= month_start) AS hires,
    sum(salary_usd) AS payroll_usd
FROM employee_rows
JOIN year_months ON hire_date <= last_day(month_start)
GROUP BY month_start, country, area

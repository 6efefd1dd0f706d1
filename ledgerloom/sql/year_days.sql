-- Every day of the reporting year.
SELECT moment::DATE AS date_day, date_trunc('month', moment)::DATE AS month_start
FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS moments(moment)

-- The first day of each month of the reporting year.
SELECT DISTINCT month_start FROM year_days

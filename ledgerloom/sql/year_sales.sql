-- The sales dated in the reporting year, with their month.
SELECT s.*, month_start FROM booked_sales AS s JOIN year_days ON date_day = transaction_date

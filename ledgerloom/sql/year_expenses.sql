-- The expenses dated in the reporting year, with their month.
SELECT e.*, month_start FROM booked_expenses AS e JOIN year_days ON date_day = expense_date

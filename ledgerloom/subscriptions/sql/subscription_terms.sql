-- Subscriptions that have a start, with their dates in order. They run while starts <= day < ends.
SELECT
    * EXCLUDE (start_date, end_date),
    least(start_date, end_date) AS starts,
    greatest(start_date, coalesce(end_date, DATE 'infinity')) AS ends
FROM booked_subscriptions
WHERE start_date IS NOT NULL

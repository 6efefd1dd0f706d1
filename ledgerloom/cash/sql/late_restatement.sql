WITH entries AS (
    SELECT 'revenue' AS kind, month_start, total_usd AS usd, received_at FROM year_sales
    UNION ALL SELECT 'spend', month_start, amount_usd, received_at FROM year_expenses
)
SELECT
    kind,
    month_start,
    sum(if(is_late, 0, usd)) AS at_close_usd,
    sum(if(is_late, usd, 0)) AS late_usd,
    count(*) FILTER (is_late) AS late_rows,
    sum(usd) AS final_usd,
    max(received_at) AS last_received_at
FROM (SELECT *, received_at >= month_start + INTERVAL 1 MONTH + INTERVAL 5 DAY AS is_late FROM entries)
GROUP BY kind, month_start

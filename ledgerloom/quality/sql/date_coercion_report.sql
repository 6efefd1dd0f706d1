SELECT
    feed AS table_name,
    column_name,
    count(cells) - count(written) AS missing,
    count(written) - count(readable) AS unreadable,
    count(readable) AS parsed,
    count(*) FILTER (year(readable) <> 2024) AS outside_calendar,
    min(readable) AS first_date,
    max(readable) AS last_date
FROM (
    SELECT
        *,
        cells[column_name] AS written,
        try_cast(regexp_extract(written, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS readable
    FROM feed_columns
    LEFT JOIN (SELECT DISTINCT * FROM delivered_rows) USING (feed)
    WHERE ends_with(column_name, '_date')
)
GROUP BY feed, column_name

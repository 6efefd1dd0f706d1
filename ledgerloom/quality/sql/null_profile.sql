SELECT
    feed AS table_name,
    column_name,
    count(cells) AS row_count,
    count(cells) - count(cells[column_name]) AS null_count
FROM feed_columns
LEFT JOIN delivered_rows USING (feed)
GROUP BY feed, column_name

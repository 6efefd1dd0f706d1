WITH null_dates AS (
    SELECT feed, cells[column_name] AS written
    FROM validated_rows
    JOIN feed_columns USING (feed)
    WHERE ends_with(column_name, '_date')
        AND try_cast(regexp_extract(written, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) IS NULL
),
counted AS (
    SELECT
        table_name,
        max(row_count) AS rows_read,
        count(*) FILTER (null_count > 0) AS columns_with_nulls,
        (SELECT count(DISTINCT cells) FROM delivered_rows WHERE feed = table_name) AS distinct_rows,
        (SELECT count(*) FROM validated_rows WHERE feed = table_name) AS rows_loaded
    FROM null_profile
    GROUP BY table_name
)
SELECT
    table_name AS feed,
    rows_read,
    columns_with_nulls::INT AS columns_with_nulls,
    rows_read - distinct_rows AS repeats_dropped,
    distinct_rows - rows_loaded AS amount_dropped,
    rows_loaded,
    (SELECT count(*) FROM null_dates AS n WHERE n.feed = table_name) AS null_dates
FROM counted

WITH declared AS (
    SELECT feed, column_name, unnest(['unique', 'not_null']) AS check_name
    FROM feed_columns
    WHERE feed = 'src_' || replace(column_name, '_id', 's')
    UNION ALL
    SELECT 'src_transactions', unnest(['customer_id', 'total_usd']), 'not_null'
),
tallies AS (
    SELECT declared.*, cells[column_name] AS cell, count(cells) AS occurrences
    FROM declared
    LEFT JOIN validated_rows USING (feed)
    GROUP BY ALL
)
SELECT
    feed AS table_name,
    column_name,
    check_name,
    CASE check_name
        WHEN 'unique' THEN count(cell) FILTER (occurrences > 1)
        ELSE coalesce(max(occurrences) FILTER (cell IS NULL), 0)
    END AS failures
FROM tallies
GROUP BY feed, column_name, check_name

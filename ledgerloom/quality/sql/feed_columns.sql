-- The columns of the six feeds.
SELECT table_name AS feed, column_name
FROM information_schema.columns
WHERE starts_with(table_name, 'src_')

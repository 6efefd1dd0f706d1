WITH split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM expense_csv_lines
    WHERE line_text <> ''
),
named AS (
    SELECT
        body.line_id,
        len(body.fields) <= len(head.fields) AS fits,
        [
            if(field IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field)
            FOR field IN body.fields
        ] AS cells,
        cells[list_position(head.fields, 'expense_id')] AS id,
        cells[list_position(head.fields, 'date')] AS dated,
        cells[list_position(head.fields, 'provider')] AS provider,
        cells[list_position(head.fields, 'category')] AS category,
        cells[list_position(head.fields, 'amount_usd')] AS amount,
        cells[list_position(head.fields, 'country')] AS country,
        CASE
            WHEN fits IS NOT TRUE THEN 'malformed'
            WHEN NOT regexp_full_match(id, '\d{1,18}') OR NOT regexp_full_match(amount, '-?\d+(\.\d+)?')
                THEN 'bad_number'
            ELSE 'ok'
        END AS outcome
    FROM split AS body
    LEFT JOIN split AS head ON head.file_name = body.file_name AND head.line_no = 1
    WHERE body.line_no <> 1
    QUALIFY row_number() OVER (PARTITION BY body.line_id ORDER BY head.line_id) = 1
)
SELECT
    line_id,
    outcome,
    try_cast(id AS BIGINT) AS expense_id,
    try_cast(regexp_extract(dated, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) AS expense_date,
    provider,
    category,
    try_cast(amount AS DOUBLE) AS amount_usd,
    country
FROM named
WHERE outcome = 'ok'
UNION ALL BY NAME
SELECT line_id, outcome FROM named WHERE outcome <> 'ok'

-- Where the three base phrases stand in each document, by trying each at every word.
WITH texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
places AS (
    SELECT
        doc_id,
        place,
        CASE
            WHEN word = 'cc' AND lead(word) OVER onward = 'by' THEN 'cc-by'
            WHEN list(word) OVER three = ['general', 'public', 'license'] THEN 'gpl'
            WHEN list(word) OVER three = ['all', 'rights', 'reserved'] THEN 'reserved'
        END AS label
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW
        onward AS (PARTITION BY doc_id ORDER BY place),
        three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY label IS NOT NULL
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts
LEFT JOIN places USING (doc_id)
GROUP BY doc_id

-- What the ingest rules leave of each feed. An amount is only enforced where a remaining row is negative in it.
WITH after_first AS (
    SELECT * FROM (SELECT DISTINCT * FROM delivered_rows)
    QUALIFY first_amount >= 0 OR count(*) FILTER (first_amount < 0) OVER (PARTITION BY feed) = 0
),
after_second AS (
    SELECT * FROM after_first
    QUALIFY second_amount >= 0 OR count(*) FILTER (second_amount < 0) OVER (PARTITION BY feed) = 0
)
SELECT * FROM after_second
QUALIFY third_amount >= 0 OR count(*) FILTER (third_amount < 0) OVER (PARTITION BY feed) = 0

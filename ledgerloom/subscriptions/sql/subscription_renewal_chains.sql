WITH RECURSIVE dated AS (
    SELECT
        subscription_id,
        customer_id,
        if(start_date > end_date, end_date, start_date) AS starts,
        if(start_date > end_date, start_date, end_date) AS ends
    FROM booked_subscriptions
),
links AS (
    SELECT DISTINCT a.subscription_id AS one, b.subscription_id AS other
    FROM dated AS a
    JOIN dated AS b ON a.customer_id = b.customer_id AND (a.ends = b.starts OR a.starts = b.ends)
),
reached AS (
    SELECT DISTINCT subscription_id, subscription_id AS member FROM dated
    UNION
    SELECT subscription_id, other FROM reached JOIN links ON one = member
)
SELECT
    reached.subscription_id,
    min(member) AS chain_id,
    count(DISTINCT member) AS chain_size,
    min(starts) AS chain_start
FROM reached
JOIN dated ON dated.subscription_id = member
GROUP BY reached.subscription_id

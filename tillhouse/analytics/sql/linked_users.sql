WITH RECURSIVE seen AS (
    SELECT DISTINCT session_id, user_id FROM raw_events WHERE user_id <> ''
), shared AS (
    SELECT * FROM seen QUALIFY count(*) OVER (PARTITION BY session_id) BETWEEN 2 AND 5
), links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there
    FROM shared AS a JOIN shared AS b USING (session_id)
), reached (user_id, origin) AS (
    SELECT DISTINCT user_id, user_id FROM seen
    UNION
    SELECT there, origin FROM reached JOIN links ON here = user_id WHERE origin < there
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id

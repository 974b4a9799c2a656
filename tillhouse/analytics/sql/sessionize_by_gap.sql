WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER in_time + INTERVAL 30 MINUTES AS after_gap
    FROM raw_events
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_ts)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM marked
)
SELECT
    user_id,
    min(event_ts) AS started_at,
    max(event_ts) AS ended_at,
    count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT session_id) AS session_ids
FROM numbered
GROUP BY user_id, visit

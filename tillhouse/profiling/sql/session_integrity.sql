SELECT
    session_id,
    count(*) AS events,
    count(DISTINCT user_id) AS users,
    users > 1 AS several_users,
    events > 4 AS too_long,
    min(event_ts) AS started_at,
    max(event_ts) AS ended_at
FROM raw_events
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING several_users OR too_long

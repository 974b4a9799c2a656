SELECT *, (epoch_us(previous_event_ts) - epoch_us(event_ts)) / 1e6 AS seconds_behind
FROM (
    SELECT
        feed_id, session_id, event_id, event_ts,
        lag(event_ts) OVER (PARTITION BY session_id ORDER BY received_at, feed_id)
            AS previous_event_ts
    FROM event_feed
    WHERE session_id IS NOT NULL AND event_ts IS NOT NULL
)
WHERE event_ts < previous_event_ts

SELECT
    event_id,
    concat_ws(
        ',',
        CASE WHEN event_type IS NULL THEN 'event_type' END,
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN session_id IS NULL THEN 'session_id' END,
        CASE WHEN product_id IS NULL THEN 'product_id' END
    ) AS null_columns,
    event_ts AS event_at
FROM raw_events
WHERE null_columns <> ''

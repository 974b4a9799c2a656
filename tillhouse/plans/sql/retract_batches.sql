WITH remaining AS (
    WITH landing_lines AS (
        SELECT * FROM main.landing_lines
        WHERE file_name NOT IN ('events_20260731.jsonl', 'events_20260811.jsonl')
    )
    SELECT * FROM {{first_valid_lines}}
)
SELECT event_id, 'kept' AS outcome, NULL::VARCHAR AS replacement_batch_id, * EXCLUDE (event_id)
FROM raw_events
UNION ALL
SELECT
    loaded.event_id,
    CASE WHEN remaining.batch_id IS NULL THEN 'removed'
        WHEN remaining.batch_id = loaded.batch_id THEN 'kept'
        ELSE 'replaced'
    END,
    nullif(remaining.batch_id, loaded.batch_id),
    remaining.* EXCLUDE (event_id, batch_id)
FROM {{first_valid_lines}} AS loaded
LEFT JOIN remaining ON loaded.event_id = remaining.event_id
WHERE loaded.event_id NOT IN (SELECT event_id FROM raw_events)

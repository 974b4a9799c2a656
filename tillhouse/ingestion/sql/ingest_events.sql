SELECT * FROM raw_events
UNION ALL BY NAME
SELECT * EXCLUDE (batch_id)
FROM {{first_valid_lines}}
WHERE event_id NOT IN (SELECT event_id FROM raw_events)

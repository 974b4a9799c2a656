SELECT *, false AS is_new FROM raw_events
UNION ALL BY NAME
SELECT * EXCLUDE (received_at), true AS is_new
FROM {{first_valid_deliveries}}
WHERE event_id NOT IN (SELECT event_id FROM raw_events)

SELECT * EXCLUDE (received_at), received_at, received_at > event_ts + INTERVAL 1 HOUR AS is_late
FROM {{first_valid_deliveries}}

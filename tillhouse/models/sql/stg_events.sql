SELECT * EXCLUDE (event_ts), event_ts AS event_at FROM raw_events

SELECT event_id, raw_event, error_message, quarantined_at FROM quarantined_events

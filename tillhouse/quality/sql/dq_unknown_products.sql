SELECT event_id, event_type, product_id, event_ts AS event_at
FROM raw_events ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL

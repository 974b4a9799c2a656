SELECT
    strftime(received_at, '%Y%m%d') AS batch_id,
    strftime(received_at, 'events_%Y%m%d.jsonl') AS file_name,
    count(*) AS line_count,
    count(DISTINCT event_id) AS distinct_event_ids,
    count(price) AS lines_with_price,
    min(event_ts) AS first_event_at,
    max(event_ts) AS last_event_at
FROM event_feed
GROUP BY ALL

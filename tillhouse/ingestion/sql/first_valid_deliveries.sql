SELECT * EXCLUDE (feed_id, is_valid)
FROM {{judged_feed}}
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, feed_id) = 1

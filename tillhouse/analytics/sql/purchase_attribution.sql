SELECT
    p.event_id,
    v.event_id AS view_event_id,
    (epoch_us(p.event_ts) - epoch_us(v.event_ts)) / 1e6 AS seconds_since_view,
    CASE WHEN v.event_id IS NOT NULL THEN (p.session_id = v.session_id) IS TRUE END AS same_session
FROM raw_events AS p
LEFT JOIN raw_events AS v
    ON v.event_type = 'page_view' AND v.user_id = p.user_id AND v.product_id = p.product_id
    AND v.event_ts BETWEEN p.event_ts - INTERVAL 168 HOURS AND p.event_ts
WHERE p.event_type = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY v.event_ts DESC, v.event_id) = 1

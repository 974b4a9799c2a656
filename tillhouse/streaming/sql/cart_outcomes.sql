WITH counted AS {{first_valid_deliveries}}
SELECT
    c.event_id AS cart_event_id,
    c.session_id,
    c.product_id,
    c.event_ts AS carted_at,
    p.event_id AS purchase_event_id,
    p.event_ts AS purchased_at
FROM counted AS c
LEFT JOIN counted AS p
    ON p.event_type = 'purchase' AND p.session_id = c.session_id AND p.product_id = c.product_id
    AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 30 MINUTES
WHERE c.event_type = 'add_to_cart'
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY p.event_ts, p.event_id) = 1

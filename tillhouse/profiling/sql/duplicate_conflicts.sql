SELECT
    event_id,
    count(*) AS deliveries,
    count(DISTINCT (
        event_type, user_id, session_id, product_id, product_category, price, quantity, event_ts
    )) AS versions,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [event_type]) > 1 THEN 'event_type' END,
        CASE WHEN count(DISTINCT [user_id]) > 1 THEN 'user_id' END,
        CASE WHEN count(DISTINCT [session_id]) > 1 THEN 'session_id' END,
        CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
        CASE WHEN count(DISTINCT [product_category]) > 1 THEN 'product_category' END,
        CASE WHEN count(DISTINCT [price]) > 1 THEN 'price' END,
        CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
        CASE WHEN count(DISTINCT [event_ts]) > 1 THEN 'event_ts' END
    ) AS differing_columns,
    first(feed_id ORDER BY received_at, feed_id) AS first_feed_id
FROM event_feed
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING versions > 1

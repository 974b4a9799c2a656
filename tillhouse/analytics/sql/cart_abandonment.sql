WITH carts AS (
    SELECT
        session_id, product_id, min(event_ts) AS carted_at,
        coalesce(sum(price * quantity), 0) AS value
    FROM raw_events
    WHERE event_type = 'add_to_cart'
        AND session_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
), outcomes AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM raw_events AS e
        WHERE event_type = 'purchase' AND event_ts >= carted_at
            AND e.session_id = carts.session_id AND e.product_id = carts.product_id
    ) AS abandoned
    FROM carts
)
SELECT
    product_id,
    count(*) AS carts,
    count(*) FILTER (abandoned) AS abandoned_carts,
    abandoned_carts / count(*) AS abandonment_rate,
    sum(if(abandoned, value, 0)) AS abandoned_value
FROM outcomes
GROUP BY product_id

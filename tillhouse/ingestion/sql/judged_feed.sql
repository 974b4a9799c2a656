SELECT
    *,
    (
        event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
        AND product_id IS NOT NULL AND product_category IS NOT NULL AND event_ts IS NOT NULL
        AND (
            event_type = 'page_view'
            OR event_type IN ('add_to_cart', 'purchase')
                AND NOT isnan(price) AND price >= 0 AND quantity > 0
        )
    ) IS TRUE AS is_valid
FROM event_feed

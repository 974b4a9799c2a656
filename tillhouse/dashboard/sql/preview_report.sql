SELECT 'total' AS section, 'total_events' AS label, count(*) AS n FROM raw_events
UNION ALL SELECT 'total', 'unique_users', count(DISTINCT user_id) FROM raw_events
UNION ALL SELECT 'total', 'unique_sessions', count(DISTINCT session_id) FROM raw_events
UNION ALL SELECT 'total', 'quarantined', count(*) FROM quarantined_events
UNION ALL SELECT 'event_type', event_type, count(*) FROM raw_events GROUP BY event_type
UNION ALL (
    SELECT 'top_category', product_category, count(*)
    FROM raw_events
    GROUP BY product_category
    ORDER BY count(*) DESC, product_category NULLS LAST
    LIMIT 5
)

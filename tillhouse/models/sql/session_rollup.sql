SELECT
    session_id,
    min(event_ts) AS started_at,
    min(event_ts)::DATE AS session_date,
    count(*) AS events,
    max(if(event_type = 'page_view', 1, 0)) AS has_page_view,
    max(if(event_type = 'add_to_cart', 1, 0)) AS has_add_to_cart,
    max(if(event_type = 'purchase', 1, 0)) AS has_purchase
FROM raw_events
GROUP BY session_id

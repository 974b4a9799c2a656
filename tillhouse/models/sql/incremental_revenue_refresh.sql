SELECT
    event_ts::DATE AS event_date,
    count(*) AS num_purchases,
    count(DISTINCT user_id) AS num_purchasing_users,
    sum(price * quantity) AS gross_revenue,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged' END AS row_status
FROM {{events_with_feed}}
WHERE event_type = 'purchase'
GROUP BY event_date

SELECT
    event_ts::DATE AS event_date,
    count(*) AS num_purchases,
    count(DISTINCT user_id) AS num_purchasing_users,
    sum(price * quantity) AS gross_revenue
FROM raw_events
WHERE event_type = 'purchase'
GROUP BY ALL

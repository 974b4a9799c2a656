SELECT
    received_at::DATE AS batch_date,
    count(*) AS events,
    count(*) FILTER (event_ts IS NULL) AS without_time,
    count(DISTINCT event_ts::DATE) AS dates_seen,
    min(event_ts)::DATE AS first_date,
    max(event_ts)::DATE AS last_date,
    count(*) FILTER (event_ts < received_at - INTERVAL 336 HOURS) AS too_old,
    count(*) FILTER (event_ts > received_at + INTERVAL 10 MINUTES) AS in_future
FROM event_feed
GROUP BY ALL

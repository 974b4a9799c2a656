-- A landed line cannot carry an infinite price.
WITH event_feed AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM main.event_feed
), merged AS MATERIALIZED {{events_with_feed}}
SELECT
    count(DISTINCT received_at::DATE) AS batches,
    count(*) AS events_read,
    (SELECT count(*) FROM merged WHERE is_new) AS events_loaded,
    count(*) FILTER (is_valid) - (SELECT count(*) FROM merged WHERE is_new) AS duplicates,
    count(*) FILTER (NOT is_valid) AS rejected,
    (SELECT count(*) FROM merged) AS stored_events,
    (SELECT count(DISTINCT [event_ts::DATE]) FROM merged WHERE event_type = 'purchase')
        AS revenue_days,
    (SELECT sum(price * quantity) FROM merged WHERE event_type = 'purchase') AS gross_revenue,
    (SELECT count(DISTINCT [session_id]) FROM merged) AS total_sessions,
    (WITH raw_events AS (SELECT * FROM merged) SELECT max(failures) = 0 FROM {{data_test_suite}})
        AS tests_passed
FROM {{judged_feed}}

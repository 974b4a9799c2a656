WITH merged AS MATERIALIZED {{events_with_feed}},
sessions AS (
    SELECT
        min(event_ts)::DATE AS date_now,
        NOT bool_and(is_new)
            AND (min(event_ts) FILTER (NOT is_new))::DATE IS DISTINCT FROM date_now AS moved
    FROM merged
    GROUP BY session_id
)
SELECT
    *,
    (SELECT count(*) FROM sessions WHERE moved AND date_now IS NOT DISTINCT FROM session_date)
        AS sessions_moved_in
FROM (WITH raw_events AS (SELECT * FROM merged) SELECT * FROM {{funnel_conversion}})

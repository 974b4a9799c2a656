WITH viewed AS (
    SELECT
        *,
        min(event_ts) FILTER (event_type = 'page_view') OVER (PARTITION BY session_id) AS viewed_at
    FROM raw_events
    WHERE session_id IS NOT NULL AND event_ts IS NOT NULL
), carted AS (
    SELECT
        *,
        min(event_ts) FILTER (event_type = 'add_to_cart' AND event_ts >= viewed_at)
            OVER (PARTITION BY session_id) AS carted_at
    FROM viewed
), sessions AS (
    SELECT
        min(event_ts)::DATE AS session_date, viewed_at, carted_at,
        min(event_ts) FILTER (event_type = 'purchase' AND event_ts >= carted_at) AS purchased_at
    FROM carted
    GROUP BY session_id, viewed_at, carted_at
)
SELECT
    session_date,
    count(*) AS sessions,
    count(viewed_at) AS viewed,
    count(carted_at) AS carted,
    count(purchased_at) AS purchased,
    median((epoch_us(purchased_at) - epoch_us(viewed_at)) / 1e6) AS median_seconds_to_purchase
FROM sessions
GROUP BY session_date

WITH calendar AS (
    SELECT unnest(generate_series(min(event_ts)::DATE, max(event_ts)::DATE, INTERVAL 1 DAY))::DATE
        AS event_date
    FROM raw_events
), daily AS (
    SELECT event_date, count(event_ts) AS events
    FROM calendar LEFT JOIN raw_events ON event_ts::DATE = event_date
    GROUP BY event_date
), compared AS (
    SELECT *, CASE WHEN count(*) OVER week = 7 THEN median(events) OVER week END AS baseline
    FROM daily
    WINDOW week AS (ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    *,
    CASE
        WHEN coalesce(baseline, 0) = 0 THEN 'unknown'
        WHEN events < baseline / 2 THEN 'low'
        WHEN events > baseline * 2 THEN 'high'
        ELSE 'normal'
    END AS volume_status
FROM compared

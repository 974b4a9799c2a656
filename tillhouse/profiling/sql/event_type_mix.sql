SELECT
    *,
    events / sum(events) OVER (PARTITION BY event_date) AS day_share,
    sum(events) OVER (PARTITION BY event_type) / sum(events) OVER () AS overall_share
FROM (
    SELECT event_ts::DATE AS event_date, event_type, count(*) AS events FROM raw_events GROUP BY ALL
)

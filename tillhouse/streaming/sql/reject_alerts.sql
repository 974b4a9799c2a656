SELECT
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS events_read,
    count(*) FILTER (NOT is_valid) AS rejected,
    round(rejected * 1e4 / events_read) / 1e4 AS reject_rate,
    rejected * 10 > events_read AS alert
FROM {{judged_feed}}
GROUP BY hour_start

WITH rebuilt AS (SELECT * EXCLUDE (batch_id) FROM {{first_valid_lines}}),
same AS (SELECT event_id FROM (SELECT * FROM raw_events INTERSECT SELECT * FROM rebuilt))
SELECT
    if(s.event_id IS NULL, r.event_ts, s.event_ts)::DATE AS event_date,
    count(*) FILTER (r.event_id IS NULL) AS only_stored,
    count(*) FILTER (s.event_id IS NULL) AS only_rebuilt,
    count(same.event_id) AS identical,
    count(*) FILTER (s.event_id = r.event_id AND same.event_id IS NULL) AS changed
FROM raw_events AS s
FULL JOIN rebuilt AS r ON s.event_id = r.event_id
LEFT JOIN same ON same.event_id = s.event_id
GROUP BY ALL

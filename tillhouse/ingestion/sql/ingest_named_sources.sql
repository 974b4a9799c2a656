WITH lines AS (SELECT * FROM landing_lines JOIN landing_files USING (file_name)),
classified AS (
    SELECT
        file_name,
        verdict = 'valid' AS is_valid,
        row_number() OVER (PARTITION BY verdict, event_id ORDER BY landed_at, file_name, line_id) = 1
            AND event_id NOT IN (SELECT event_id FROM raw_events) AS is_first
    FROM {{line_verdicts}}
)
SELECT
    file_name,
    CASE WHEN starts_with(file_name, 'events_') AND ends_with(file_name, '.jsonl')
        THEN strftime(landed_at, '%Y%m%d')
        ELSE regexp_replace(file_name, '(.)\.[^.]+$', '\1')
    END AS batch_id,
    count(is_valid) AS events_read,
    count(*) FILTER (is_valid AND is_first) AS events_loaded,
    count(*) FILTER (is_valid AND NOT is_first) AS duplicates,
    count(*) FILTER (NOT is_valid) AS rejected
FROM landing_files LEFT JOIN classified USING (file_name)
GROUP BY file_name, landed_at

-- Ingests the batches in chosen on top of the ids in stored; the including statement defines both.
WITH classified AS (
    SELECT
        batch_id,
        verdict = 'valid' AS is_valid,
        row_number() OVER (PARTITION BY verdict, event_id ORDER BY batch_id, line_id) = 1
            AND event_id NOT IN (SELECT event_id FROM stored) AS is_first
    FROM {{judged_batch_lines}}
    WHERE batch_id IN (SELECT batch_id FROM chosen)
)
SELECT
    batch_id,
    count(is_valid) AS events_read,
    count(*) FILTER (is_valid AND is_first) AS events_loaded,
    count(*) FILTER (is_valid AND NOT is_first) AS duplicates,
    count(*) FILTER (NOT is_valid) AS rejected
FROM chosen LEFT JOIN classified USING (batch_id)
GROUP BY batch_id

WITH chosen AS {{listed_batches}},
stored AS (SELECT '' AS event_id WHERE false),
first_attempts AS {{batch_counters}}
SELECT
    batch_id, 1 AS attempt, events_read, events_loaded, duplicates, rejected,
    rejected AS quarantined_rows
FROM first_attempts
UNION ALL
SELECT batch_id, 2, events_read, 0, events_loaded + duplicates, rejected, 2 * rejected
FROM first_attempts

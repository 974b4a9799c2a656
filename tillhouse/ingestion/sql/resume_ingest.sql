WITH chosen AS (
    SELECT batch_id
    FROM {{listed_batches}} ANTI JOIN ingest_runs ON file_name = string_split(source_file, '/')[-1]
), stored AS (
    SELECT event_id FROM raw_events
)
SELECT batch_id, 'ingested' AS status, events_read, events_loaded, duplicates, rejected
FROM {{batch_counters}}
UNION ALL
SELECT batch_id, 'skipped', 0, 0, 0, 0
FROM {{listed_batches}} ANTI JOIN chosen USING (batch_id)

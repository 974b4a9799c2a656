SELECT
    batch_id,
    source_file,
    events_read::BIGINT AS events_read,
    events_loaded::BIGINT AS events_loaded,
    duplicates::BIGINT AS duplicates,
    rejected::BIGINT AS rejected,
    ingested_at,
    round(rejected * 1e4 / nullif(events_read, 0)) / 1e4 AS reject_rate
FROM ingest_runs

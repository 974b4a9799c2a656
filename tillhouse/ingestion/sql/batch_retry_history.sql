SELECT
    regexp_replace(batch_id, '^events_', '') AS batch_id,
    count(*) AS attempts,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at,
    coalesce(sum(events_loaded), 0)::BIGINT AS events_loaded,
    count(*) FILTER (events_loaded = 0 AND duplicates + rejected = events_read) AS idle_attempts,
    attempts - idle_attempts <= 1 AS harmless
FROM ingest_runs
WHERE batch_id IS NOT NULL
GROUP BY 1
HAVING count(*) > 1

WITH reported AS (
    SELECT
        ingested_at,
        count(*) AS runs,
        sum(rejected) AS rejects,
        count(*) FILTER ((events_read = events_loaded + duplicates + rejected) IS NOT TRUE)
            AS unbalanced
    FROM ingest_runs
    GROUP BY ingested_at
), found AS (
    SELECT
        (SELECT min(ingested_at) FROM reported WHERE ingested_at >= quarantined_at) AS run_at,
        count(*) AS quarantined
    FROM quarantined_events
    GROUP BY 1
)
SELECT
    ingested_at,
    coalesce(runs, 0) AS runs,
    coalesce(rejects, 0)::BIGINT AS reported_rejects,
    coalesce(quarantined, 0) AS quarantined_rows,
    quarantined_rows - reported_rejects AS unreported_rows,
    coalesce(unbalanced, 0) AS unbalanced_runs
FROM reported FULL JOIN found ON ingested_at IS NOT DISTINCT FROM run_at

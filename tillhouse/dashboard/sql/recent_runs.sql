WITH latest AS (
    SELECT
        row_number() OVER (
            ORDER BY ingested_at DESC NULLS LAST, batch_id NULLS LAST, events_read NULLS LAST,
                events_loaded NULLS LAST, duplicates NULLS LAST, rejected NULLS LAST
        )::INTEGER AS run_rank,
        batch_id, events_read, events_loaded, duplicates, rejected, reject_rate, ingested_at
    FROM {{stg_ingest_runs}}
    QUALIFY run_rank <= 20
)
SELECT
    *,
    max(reject_rate) OVER () AS max_reject_rate,
    (max(reject_rate) OVER () > 0) IS TRUE AS warning
FROM latest

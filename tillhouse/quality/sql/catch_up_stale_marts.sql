WITH merged AS MATERIALIZED {{ingest_events}},
models AS (SELECT unnest(['daily_revenue', 'funnel_conversion', 'top_products']) AS model),
built AS MATERIALIZED (
    SELECT model, count(counts) AS mart_rows, max(mart_date) AS newest_date
    FROM models LEFT JOIN {{all_mart_rows}} USING (model)
    GROUP BY model
), rebuilt AS (
    WITH raw_events AS (SELECT * FROM merged)
    SELECT model, count(counts) AS mart_rows, max(mart_date) AS newest_date
    FROM models LEFT JOIN {{all_mart_rows}} USING (model)
    GROUP BY model
), states AS (
    SELECT 'built' AS stage, *, (SELECT max(event_ts)::DATE FROM raw_events) AS newest FROM built
    UNION ALL SELECT 'ingested', *, (SELECT max(event_ts)::DATE FROM merged) FROM built
    UNION ALL SELECT 'rebuilt', *, (SELECT max(event_ts)::DATE FROM merged) FROM rebuilt
), tested AS MATERIALIZED (
    SELECT
        * EXCLUDE (newest, landed),
        newest - newest_date AS days_behind_events,
        landed - newest_date AS days_behind_landing,
        (days_behind_events <= 1 AND days_behind_landing <= 1) IS NOT TRUE AS stale
    FROM states, (
        SELECT max(try_strptime(regexp_extract(batch_id, '^[0-9]{8}'), '%Y%m%d'))::DATE AS landed
        FROM {{listed_batches}}
    )
)
SELECT * FROM tested WHERE stage <> 'rebuilt'
UNION ALL
SELECT * REPLACE ('refreshed' AS stage)
FROM tested
WHERE tested.stage = if(
    model IN (SELECT model FROM tested WHERE stage = 'ingested' AND stale), 'rebuilt', 'ingested'
)

WITH chosen AS {{listed_batches}},
stored AS (SELECT event_id FROM raw_events)
SELECT * FROM {{batch_counters}}

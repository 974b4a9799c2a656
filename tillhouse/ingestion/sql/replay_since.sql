SELECT
    since,
    count(DISTINCT listed.batch_id) AS files,
    count(verdict) AS events_read,
    count(DISTINCT event_id) FILTER (verdict = 'valid') AS events_loaded,
    count(*) FILTER (verdict = 'valid') - events_loaded AS duplicates,
    count(*) FILTER (verdict <> 'valid') AS rejected
FROM (VALUES ('20260801'), ('20990101')) AS starts (since)
LEFT JOIN {{listed_batches}} AS listed ON listed.batch_id >= since
LEFT JOIN {{judged_batch_lines}} AS judged ON judged.batch_id = listed.batch_id
GROUP BY since

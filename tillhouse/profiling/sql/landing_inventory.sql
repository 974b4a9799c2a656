WITH batches AS (
    SELECT file_name, batch_id, row_number() OVER (ORDER BY batch_id) AS replay_position
    FROM {{listed_batches}}
)
SELECT
    f.file_name,
    batch_id,
    replay_position,
    count(line_text) AS line_count,
    count(*) FILTER (NOT regexp_matches(line_text, '\S')) AS blank_lines,
    coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS size_bytes,
    (SELECT count(*) FROM ingest_runs WHERE string_split(source_file, '/')[-1] = f.file_name)
        AS times_ingested
FROM landing_files AS f
LEFT JOIN batches USING (file_name)
LEFT JOIN landing_lines USING (file_name)
GROUP BY f.file_name, batch_id, replay_position

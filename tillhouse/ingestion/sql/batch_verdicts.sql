SELECT
    batch_id,
    verdict,
    count(*) AS line_count,
    min(error_message) AS example_message,
    count(*) / sum(count(*)) OVER (PARTITION BY batch_id) AS line_share
FROM {{explained_batch_lines}}
GROUP BY batch_id, verdict

WITH lines AS (
    SELECT *, file_name[8:-7] AS batch_id
    FROM landing_lines
    WHERE starts_with(file_name, 'events_') AND ends_with(file_name, '.jsonl')
)
SELECT * FROM {{line_verdicts}}

SELECT file_name, file_name[8:-7] AS batch_id, landed_at
FROM landing_files
WHERE starts_with(file_name, 'events_') AND ends_with(file_name, '.jsonl')

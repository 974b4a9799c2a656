SELECT batch_id, event_id, line_text AS raw_event, error_message
FROM {{explained_batch_lines}}
WHERE verdict <> 'valid'

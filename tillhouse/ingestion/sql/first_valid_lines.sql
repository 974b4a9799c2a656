SELECT
    event_id, event_type, user_id, session_id, product_id, product_category, price, quantity,
    event_ts, batch_id
FROM {{judged_batch_lines}}
WHERE verdict = 'valid'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id, line_id) = 1

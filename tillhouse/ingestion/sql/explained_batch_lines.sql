SELECT
    *,
    CASE verdict
        WHEN 'valid' THEN NULL
        WHEN 'missing_fields'
            THEN printf('event %s missing fields: [%s]', shown_id, array_to_string(missing, ', '))
        WHEN 'unknown_event_type'
            THEN 'unknown event_type: ' || coalesce('''' || event_type || '''', 'None')
        WHEN 'missing_price_quantity'
            THEN printf('event %s is %s but missing price/quantity', shown_id, event_type)
        WHEN 'negative_price' THEN printf('event %s has negative price', shown_id)
        WHEN 'non_positive_quantity' THEN printf('event %s has non-positive quantity', shown_id)
        WHEN 'null_event_id' THEN 'null event_id'
        ELSE replace(verdict, '_', ' ')
    END AS error_message
FROM {{judged_batch_lines}}

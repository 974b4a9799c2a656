WITH objects AS MATERIALIZED (
    SELECT raw_event, quarantined_at
    FROM quarantined_events
    WHERE CASE WHEN json_valid(raw_event) THEN json_type(raw_event) = 'OBJECT' END
), lines AS (
    SELECT
        raw_event,
        quarantined_at,
        json_merge_patch(
            raw_event,
            json_object('event_type', lower(trim(raw_event ->> '$.event_type', ' '))),
            CASE
                WHEN json_exists(raw_event, '$.product_category') OR product_category IS NULL
                    THEN '{}'
                ELSE json_object('product_category', product_category)
            END
        )::VARCHAR AS line_text
    FROM objects
    LEFT JOIN {{one_row_per_product}} ON product_id = (raw_event ->> '$.product_id')
)
SELECT
    event_id, event_type, user_id, session_id, product_id, product_category, price, quantity,
    event_ts
FROM {{line_verdicts}}
WHERE verdict = 'valid' AND event_id NOT IN (SELECT event_id FROM raw_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY quarantined_at NULLS LAST, raw_event) = 1

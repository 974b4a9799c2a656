-- Judges the line_text of a relation named lines, which the including statement defines.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc
    FROM lines
    WHERE regexp_matches(line_text, '\S')
), fields AS (
    SELECT
        *,
        doc ->> '$.event_id' AS event_id,
        doc ->> '$.event_type' AS event_type,
        doc ->> '$.user_id' AS user_id,
        doc ->> '$.session_id' AS session_id,
        doc ->> '$.product_id' AS product_id,
        doc ->> '$.product_category' AS product_category,
        doc ->> '$.timestamp' AS sent_time,
        CASE WHEN json_type(doc, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.price' AS DOUBLE) END AS sent_price,
        CASE WHEN json_type(doc, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.quantity' AS DOUBLE) END AS sent_quantity,
        json_keys(doc) AS sent_keys
    FROM documents
), typed AS (
    SELECT
        *,
        CASE WHEN isfinite(sent_price) THEN sent_price END AS price,
        TRY_CAST(round_even(sent_quantity, 0) AS INTEGER) AS quantity,
        CASE WHEN regexp_full_match(
            sent_time, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
        ) THEN
            TRY_CAST(regexp_replace(sent_time, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(
                TRY_CAST(regexp_extract(sent_time, '[+-](\d\d:\d\d)$', 1) || ':00' AS INTERVAL),
                INTERVAL 0 MINUTES
            ) * CASE WHEN sent_time[-6] = '-' THEN -1 ELSE 1 END
        END AS event_ts,
        [
            '''' || name || ''''
            FOR name IN [
                'event_id', 'event_type', 'user_id', 'session_id', 'product_id',
                'product_category', 'timestamp'
            ]
            IF NOT list_contains(sent_keys, name)
        ] AS missing,
        coalesce(event_id, if(list_contains(sent_keys, 'event_id'), 'None', '<unknown>'))
            AS shown_id
    FROM fields
)
SELECT
    *,
    coalesce(
        CASE
            WHEN doc IS NULL THEN 'malformed_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_an_object'
            WHEN len(missing) > 0 THEN 'missing_fields'
            WHEN event_type IS NULL OR event_type NOT IN ('page_view', 'add_to_cart', 'purchase')
                THEN 'unknown_event_type'
            WHEN event_type = 'page_view' THEN NULL
            WHEN NOT list_has_all(sent_keys, ['price', 'quantity']) THEN 'missing_price_quantity'
            WHEN price IS NULL THEN 'invalid_price'
            WHEN price < 0 THEN 'negative_price'
            WHEN isfinite(sent_quantity) IS NOT TRUE THEN 'invalid_quantity'
            WHEN sent_quantity <= 0 THEN 'non_positive_quantity'
        END,
        CASE
            WHEN sent_time IS NOT NULL AND event_ts IS NULL THEN 'invalid_timestamp'
            WHEN event_id IS NULL THEN 'null_event_id'
            ELSE 'valid'
        END
    ) AS verdict
FROM typed

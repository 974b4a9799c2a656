SELECT
    quarantined_at::DATE AS quarantine_date,
    CASE
        WHEN starts_with(error_message, 'unknown event_type: ') THEN 'unknown_event_type'
        WHEN contains(error_message, ' missing fields: ') THEN 'missing_fields'
        WHEN ends_with(error_message, 'but missing price/quantity') THEN 'missing_price_quantity'
        WHEN ends_with(error_message, 'has negative price') THEN 'negative_price'
        WHEN ends_with(error_message, 'has non-positive quantity') THEN 'non_positive_quantity'
        ELSE 'other'
    END AS reason,
    count(*) AS rejections,
    count(DISTINCT raw_event) AS distinct_events,
    count(*) FILTER (event_id IS NULL) AS without_event_id
FROM quarantined_events
GROUP BY ALL

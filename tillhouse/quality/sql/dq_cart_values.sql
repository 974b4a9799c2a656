SELECT *
FROM {{stg_events}}
WHERE event_type IN ('add_to_cart', 'purchase') AND (price >= 0 AND quantity > 0) IS NOT TRUE

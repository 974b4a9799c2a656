SELECT
    'stg_events' AS model, event_id AS key_value, count(*) AS copies, count(DISTINCT e) AS variants
FROM raw_events AS e
GROUP BY event_id
HAVING count(event_id) > 1
UNION ALL
SELECT 'products', product_id, count(*), count(DISTINCT p)
FROM products AS p
GROUP BY product_id
HAVING count(product_id) > 1

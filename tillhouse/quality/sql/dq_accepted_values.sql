SELECT
    'stg_events' AS model, 'event_type' AS column_name, event_type AS bad_value,
    count(*) AS row_count
FROM raw_events
WHERE event_type NOT IN ('page_view', 'add_to_cart', 'purchase')
GROUP BY event_type
UNION ALL
SELECT 'products', 'product_category', product_category, count(*)
FROM products
WHERE product_category NOT IN (
    'electronics', 'home_and_kitchen', 'apparel', 'beauty', 'sports_and_outdoors', 'books'
)
GROUP BY product_category

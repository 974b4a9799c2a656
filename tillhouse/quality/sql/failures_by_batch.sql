WITH checked AS (
    SELECT
        batch_id,
        user_id IS NULL OR session_id IS NULL OR product_id IS NULL AS has_null,
        event_type <> 'page_view' AND (price >= 0 AND quantity > 0) IS NOT TRUE AS has_bad_values,
        product_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM products AS p WHERE p.product_id = e.product_id)
            AS is_unlisted,
        EXISTS (
            SELECT 1 FROM products AS p
            WHERE p.product_id = e.product_id
                AND p.product_category IS DISTINCT FROM e.product_category
        ) AS is_mismatched
    FROM {{first_valid_lines}} AS e
)
SELECT
    batch_id,
    count(*) AS events,
    count(*) FILTER (has_null) AS with_nulls,
    count(*) FILTER (has_bad_values) AS bad_cart_values,
    count(*) FILTER (is_unlisted) AS unknown_products,
    count(*) FILTER (is_mismatched) AS wrong_categories
FROM checked
GROUP BY batch_id

WITH claims AS (
    SELECT product_id, product_category, count(*) AS n
    FROM raw_events
    WHERE product_id IS NOT NULL AND product_category IS NOT NULL
    GROUP BY ALL
)
SELECT
    product_id,
    count(*) AS categories,
    sum(n)::BIGINT AS events,
    first(product_category ORDER BY n DESC, product_category) AS main_category,
    (sum(n) - max(n))::BIGINT AS other_events
FROM claims
GROUP BY product_id
HAVING categories > 1

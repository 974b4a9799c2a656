WITH claims AS (
    SELECT user_id, product_category, count(*) AS n
    FROM raw_events
    WHERE user_id IS NOT NULL AND product_category IS NOT NULL
    GROUP BY ALL
)
SELECT
    user_id,
    sum(n)::BIGINT AS events,
    count(*) AS categories,
    first(product_category ORDER BY n DESC, product_category) AS top_category,
    max(n) AS top_events,
    max(n) / sum(n) AS top_share
FROM claims
GROUP BY user_id

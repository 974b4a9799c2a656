WITH members AS (
    SELECT DISTINCT session_id, product_id
    FROM raw_events
    WHERE event_type = 'purchase' AND session_id IS NOT NULL AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members
)
SELECT
    a.product_id,
    b.product_id AS other_product_id,
    count(*) AS baskets_together,
    count(*) / a.baskets AS confidence,
    count(*) / a.baskets / b.baskets * (SELECT count(DISTINCT session_id) FROM members) AS lift
FROM counted AS a JOIN counted AS b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2

WITH ranked AS (
    SELECT count(*) AS own_events, row_number() OVER (ORDER BY count(*) DESC) AS place
    FROM raw_events
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), tiers (tier, places) AS (
    VALUES
        ('top_1', 1), ('top_10', 10), ('top_100', 100),
        ('top_1_percent', (SELECT (count(*) + 99) // 100 FROM ranked)),
        ('top_10_percent', (SELECT (count(*) + 9) // 10 FROM ranked))
)
SELECT
    tier,
    count(place) AS users,
    coalesce(sum(own_events), 0)::BIGINT AS events,
    sum(own_events) / (SELECT sum(own_events) FROM ranked) AS event_share
FROM tiers LEFT JOIN ranked ON place <= places
GROUP BY tier

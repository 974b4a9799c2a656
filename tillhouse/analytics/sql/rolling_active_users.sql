WITH activity AS (
    SELECT user_id, event_ts::DATE AS day, bool_or(event_type = 'purchase') AS bought
    FROM raw_events
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    event_date,
    count(DISTINCT user_id) FILTER (day = event_date) AS users_1_day,
    count(DISTINCT user_id) FILTER (day > event_date - 14) AS users_14_days,
    count(DISTINCT user_id) AS users_30_days,
    count(DISTINCT user_id) FILTER (day > event_date - 14 AND bought) AS purchasers_14_days
FROM (SELECT DISTINCT day AS event_date FROM activity)
JOIN activity ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date

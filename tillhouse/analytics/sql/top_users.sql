WITH buyers AS (
    SELECT
        user_id,
        count(*) AS events,
        count(DISTINCT session_id) AS sessions,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        coalesce(sum(price * quantity) FILTER (event_type = 'purchase'), 0) AS gross_revenue,
        max(event_ts) FILTER (event_type = 'purchase') AS last_purchase_at
    FROM raw_events
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING purchases > 0
)
SELECT
    row_number() OVER (ORDER BY round(gross_revenue, 2) DESC, user_id)::INTEGER AS revenue_rank, *
FROM buyers
QUALIFY revenue_rank <= 100

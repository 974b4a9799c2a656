WITH raw_events AS MATERIALIZED {{first_valid_lines}}
SELECT
    coalesce(event_date, session_date) AS mart_date,
    num_purchases, num_purchasing_users, gross_revenue, total_sessions, sessions_with_purchase
FROM {{daily_revenue}}
FULL JOIN {{funnel_conversion}} ON event_date IS NOT DISTINCT FROM session_date

WITH weeks AS (
    SELECT
        user_id, event_type,
        date_trunc('week', event_ts)::DATE AS week,
        date_trunc('week', min(event_ts) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM raw_events
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY cohort_week
)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS weeks_since,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchasing_users,
    active_users / cohort_users AS retention_rate
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users

WITH aged AS (SELECT *, max(event_date) OVER () - event_date AS age FROM {{daily_revenue}})
SELECT
    window_days,
    coalesce(sum(gross_revenue), 0) AS gross_revenue,
    coalesce(sum(num_purchases), 0)::BIGINT AS purchases,
    sessions,
    purchase / nullif(sessions, 0) AS session_purchase_rate
FROM {{funnel_totals}}
LEFT JOIN aged ON age < window_days
WHERE window_days IN (3, 14, 30)
GROUP BY window_days, sessions, purchase

WITH newest (model, newest_date) AS (
    SELECT 'daily_revenue', max(event_date) FROM {{daily_revenue}}
    UNION ALL SELECT 'funnel_conversion', max(session_date) FROM {{funnel_conversion}}
    UNION ALL SELECT 'top_products', max(event_date) FROM {{top_products}}
), lags AS (
    SELECT
        *,
        ((SELECT max(event_ts)::DATE FROM raw_events) - newest_date)::INTEGER
            AS days_behind_events,
        ((SELECT max(landed_at)::DATE FROM {{listed_batches}}) - newest_date)::INTEGER
            AS days_behind_landing
    FROM newest
)
SELECT *, (days_behind_landing <= 1) IS NOT TRUE AS stale FROM lags

SELECT *, sum(events) OVER (ORDER BY days_late) / sum(events) OVER () AS cumulative_share
FROM (
    SELECT
        (received_at::DATE - event_ts::DATE)::INTEGER AS days_late,
        count(*) AS events,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        sum(if(event_type = 'purchase', price * quantity, 0)) AS gross_revenue
    FROM {{first_valid_deliveries}}
    GROUP BY ALL
)

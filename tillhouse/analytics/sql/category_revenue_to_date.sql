WITH daily AS (
    SELECT product_category, event_date, coalesce(sum(gross_revenue), 0) AS gross_revenue
    FROM {{top_products}}
    WHERE event_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.product_category,
    today.event_date,
    any_value(today.gross_revenue) AS gross_revenue,
    sum(past.gross_revenue) FILTER (past.event_date > today.event_date - 7) AS revenue_7_days,
    sum(past.gross_revenue) FILTER (past.event_date >= date_trunc('month', today.event_date))
        AS revenue_month_to_date
FROM daily AS today
JOIN daily AS past
    ON past.product_category IS NOT DISTINCT FROM today.product_category
    AND past.event_date <= today.event_date
GROUP BY today.product_category, today.event_date

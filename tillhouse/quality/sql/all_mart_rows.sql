SELECT
    'top_products' AS model,
    event_date AS mart_date,
    [product_id, product_category] AS product,
    [num_purchases, units_sold] AS counts,
    gross_revenue AS revenue
FROM {{top_products}}
UNION ALL
SELECT 'daily_revenue', event_date, NULL, [num_purchases, num_purchasing_users], gross_revenue
FROM {{daily_revenue}}
UNION ALL
SELECT
    'funnel_conversion', session_date, NULL,
    [total_sessions, sessions_with_page_view, sessions_with_add_to_cart, sessions_with_purchase],
    NULL
FROM {{funnel_conversion}}

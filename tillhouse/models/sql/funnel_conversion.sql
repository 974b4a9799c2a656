SELECT
    session_date,
    count(*) AS total_sessions,
    sum(has_page_view)::BIGINT AS sessions_with_page_view,
    sum(has_add_to_cart)::BIGINT AS sessions_with_add_to_cart,
    sum(has_purchase)::BIGINT AS sessions_with_purchase,
    round(sum(has_add_to_cart) * 1e4 / nullif(sum(has_page_view), 0)) / 1e4 AS view_to_cart_rate,
    round(sum(has_purchase) * 1e4 / nullif(sum(has_add_to_cart), 0)) / 1e4 AS cart_to_purchase_rate
FROM {{session_rollup}}
GROUP BY session_date

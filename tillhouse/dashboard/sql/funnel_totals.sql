WITH aged AS (SELECT *, max(session_date) OVER () - session_date AS age FROM {{session_rollup}})
SELECT
    window_days,
    count(age) AS sessions,
    count(*) FILTER (has_page_view = 1) AS page_view,
    count(*) FILTER (has_add_to_cart = 1) AS add_to_cart,
    count(*) FILTER (has_purchase = 1) AS purchase,
    add_to_cart / nullif(page_view, 0) AS view_to_cart_rate,
    purchase / nullif(add_to_cart, 0) AS cart_to_purchase_rate
FROM (VALUES (0), (3), (14), (30)) AS windows (window_days)
LEFT JOIN aged ON age < window_days
GROUP BY window_days

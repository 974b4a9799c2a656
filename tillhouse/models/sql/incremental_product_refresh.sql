SELECT
    event_ts::DATE AS event_date,
    product_id,
    products.product_category,
    count(*) AS num_purchases,
    sum(quantity)::BIGINT AS units_sold,
    sum(purchases.price * quantity) AS gross_revenue,
    CASE
        WHEN bool_and(bool_and(is_new)) OVER (PARTITION BY event_date) THEN 'inserted'
        WHEN bool_or(date_is_touched) THEN 'updated'
        ELSE 'unchanged'
    END AS row_status
FROM (
    SELECT *, bool_or(is_new) OVER (PARTITION BY event_ts::DATE) AS date_is_touched
    FROM {{events_with_feed}}
    WHERE event_type = 'purchase'
) AS purchases
JOIN products USING (product_id)
GROUP BY event_date, product_id, products.product_category

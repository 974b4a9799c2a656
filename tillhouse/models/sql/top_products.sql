SELECT
    event_ts::DATE AS event_date,
    product_id,
    products.product_category,
    count(*) AS num_purchases,
    sum(quantity)::BIGINT AS units_sold,
    sum(raw_events.price * quantity) AS gross_revenue
FROM raw_events JOIN products USING (product_id)
WHERE event_type = 'purchase'
GROUP BY ALL

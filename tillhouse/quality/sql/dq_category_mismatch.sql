SELECT
    product_id,
    raw_events.product_category AS event_category,
    products.product_category AS catalog_category,
    count(*) AS event_count
FROM raw_events JOIN products USING (product_id)
WHERE event_category IS DISTINCT FROM catalog_category
GROUP BY ALL

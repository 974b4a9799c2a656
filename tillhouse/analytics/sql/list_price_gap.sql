SELECT
    product_id,
    list_price,
    count(*) AS purchases,
    count(*) FILTER (price < list_price) AS below_list,
    count(*) FILTER (price > list_price) AS above_list,
    sum(price * quantity) AS gross_revenue,
    sum(list_price * quantity) AS list_revenue,
    gross_revenue / nullif(list_revenue, 0) AS paid_share
FROM raw_events JOIN {{one_row_per_product}} USING (product_id)
WHERE event_type = 'purchase' AND price >= 0 AND quantity > 0 AND list_price IS NOT NULL
GROUP BY product_id, list_price

WITH purchases AS (
    SELECT
        event_ts::DATE AS event_date,
        coalesce(price * quantity, 0) AS amount,
        coalesce(listings, 0) AS listings
    FROM raw_events LEFT JOIN {{one_row_per_product}} USING (product_id)
    WHERE event_type = 'purchase'
)
SELECT
    event_date,
    sum(amount) AS daily_total,
    sum(amount * listings) AS product_total,
    count(*) FILTER (listings = 0) AS unlisted_purchases,
    sum(if(listings = 0, amount, 0)) AS unlisted_revenue,
    sum(if(listings > 1, amount * (listings - 1), 0)) AS overcounted_revenue
FROM purchases
GROUP BY event_date

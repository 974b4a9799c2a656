WITH purchases AS (
    SELECT
        listed.product_category,
        product_id,
        coalesce(price * quantity, 0) AS amount,
        (max(event_ts::DATE) OVER () - event_ts::DATE) // 7 AS weeks_ago
    FROM raw_events JOIN {{one_row_per_product}} AS listed USING (product_id)
    WHERE event_type = 'purchase' AND event_ts IS NOT NULL AND listed.product_category IS NOT NULL
), ranked AS (
    SELECT
        product_category, product_id, weeks_ago,
        sum(amount) AS revenue,
        row_number() OVER (
            PARTITION BY product_category, weeks_ago ORDER BY round(sum(amount), 2) DESC, product_id
        )::INTEGER AS place
    FROM purchases
    GROUP BY product_category, product_id, weeks_ago
)
SELECT
    this_week.product_category,
    this_week.place AS revenue_rank,
    this_week.product_id,
    this_week.revenue AS gross_revenue,
    week_before.place AS previous_rank,
    week_before.revenue AS previous_revenue
FROM ranked AS this_week
LEFT JOIN ranked AS week_before
    ON week_before.product_id = this_week.product_id AND week_before.weeks_ago = 1
WHERE this_week.weeks_ago = 0 AND this_week.place <= 5

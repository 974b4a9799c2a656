WITH sales AS (
    SELECT
        time_bucket(INTERVAL 6 HOURS, event_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
        product_id, listed.product_category, price, quantity
    FROM {{first_valid_deliveries}} JOIN {{one_row_per_product}} AS listed USING (product_id)
    WHERE event_type = 'purchase'
)
SELECT
    window_start,
    row_number() OVER (
        PARTITION BY window_start ORDER BY round(sum(price * quantity), 2) DESC, product_id
    )::INTEGER AS revenue_rank,
    product_id,
    product_category,
    sum(quantity)::BIGINT AS units_sold,
    sum(price * quantity) AS gross_revenue
FROM sales
GROUP BY window_start, product_id, product_category
QUALIFY revenue_rank <= 3

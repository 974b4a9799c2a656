WITH recent AS (SELECT * FROM {{top_products}} QUALIFY event_date > max(event_date) OVER () - 14)
SELECT
    row_number() OVER (
        ORDER BY round(sum(gross_revenue), 2) DESC NULLS LAST, product_id,
            product_category NULLS LAST
    )::INTEGER AS revenue_rank,
    product_id,
    product_category,
    sum(num_purchases)::BIGINT AS num_purchases,
    sum(units_sold)::BIGINT AS units_sold,
    sum(gross_revenue) AS gross_revenue
FROM recent
GROUP BY product_id, product_category
QUALIFY revenue_rank <= 10

WITH judged AS MATERIALIZED (
    SELECT
        *,
        CASE
            WHEN event_type = 'page_view' THEN NULL
            WHEN event_type IS NULL OR event_type NOT IN ('add_to_cart', 'purchase')
                THEN 'unknown_type'
            WHEN price IS NULL OR quantity IS NULL THEN 'missing_values'
            WHEN price < 0 OR NOT isfinite(price) THEN 'bad_price'
            WHEN quantity <= 0 THEN 'bad_quantity'
        END AS fault
    FROM raw_events
), counted AS (
    SELECT
        event_ts::DATE AS day,
        count(*) FILTER (fault = 'unknown_type') AS unknown_type,
        count(*) FILTER (fault = 'missing_values') AS missing_values,
        count(*) FILTER (fault = 'bad_price') AS bad_price,
        count(*) FILTER (fault = 'bad_quantity') AS bad_quantity,
        count(*) FILTER (fault IS NULL) AS kept_events
    FROM judged
    GROUP BY day
), afterwards AS (
    WITH raw_events AS (SELECT * FROM judged WHERE fault IS NULL)
    SELECT
        mart_date,
        sum(revenue) FILTER (model = 'daily_revenue') AS revenue_after,
        max(counts[1]) FILTER (model = 'funnel_conversion') AS sessions_after,
        sum(revenue) FILTER (model = 'top_products') AS product_revenue_after
    FROM {{all_mart_rows}}
    GROUP BY mart_date
)
SELECT
    day AS event_date,
    counted.* EXCLUDE (day),
    gross_revenue AS revenue_before,
    afterwards.* EXCLUDE (mart_date)
FROM counted
LEFT JOIN {{daily_revenue}} AS revenue ON day IS NOT DISTINCT FROM revenue.event_date
LEFT JOIN afterwards ON day IS NOT DISTINCT FROM mart_date

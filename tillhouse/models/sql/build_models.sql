SELECT
    'products' AS model, 'seed' AS "materialized", count(*) AS row_count,
    NULL::DOUBLE AS gross_revenue
FROM products
UNION ALL SELECT 'stg_events', 'view', count(*), NULL FROM raw_events
UNION ALL SELECT 'stg_quarantined_events', 'view', count(*), NULL FROM quarantined_events
UNION ALL SELECT 'stg_ingest_runs', 'view', count(*), NULL FROM ingest_runs
UNION ALL SELECT 'daily_revenue', 'table', count(*), sum(gross_revenue) FROM {{daily_revenue}}
UNION ALL SELECT 'funnel_conversion', 'table', count(*), NULL FROM {{funnel_conversion}}
UNION ALL SELECT 'top_products', 'table', count(*), sum(gross_revenue) FROM {{top_products}}

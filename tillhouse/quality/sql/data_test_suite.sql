WITH revenue AS {{daily_revenue}},
funnel AS {{funnel_conversion}},
checked_for_null AS (
    SELECT 'stg_events' AS model, MAP {
        'event_id': event_id IS NULL, 'event_type': event_type IS NULL, 'user_id': user_id IS NULL,
        'session_id': session_id IS NULL, 'product_id': product_id IS NULL
    } AS is_null
    FROM raw_events
    UNION ALL
    SELECT 'stg_quarantined_events', MAP {
        'error_message': error_message IS NULL, 'quarantined_at': quarantined_at IS NULL
    }
    FROM quarantined_events
    UNION ALL
    SELECT 'stg_ingest_runs', MAP {
        'batch_id': batch_id IS NULL, 'events_read': events_read IS NULL,
        'ingested_at': ingested_at IS NULL
    }
    FROM ingest_runs
    UNION ALL
    SELECT 'daily_revenue', MAP {
        'event_date': event_date IS NULL, 'gross_revenue': gross_revenue IS NULL
    }
    FROM revenue
    UNION ALL
    SELECT 'funnel_conversion', MAP {
        'session_date': session_date IS NULL, 'total_sessions': total_sessions IS NULL,
        'sessions_with_page_view': sessions_with_page_view IS NULL
    }
    FROM funnel
    UNION ALL
    SELECT 'top_products', MAP {
        'event_date': event_date IS NULL, 'product_id': product_id IS NULL,
        'gross_revenue': gross_revenue IS NULL
    }
    FROM {{top_products}}
    UNION ALL
    SELECT 'products', MAP {
        'product_id': product_id IS NULL, 'product_category': product_category IS NULL,
        'price': price IS NULL
    }
    FROM products
), failures (model, test, column_name) AS (
    SELECT model, 'not_null', unnest([e.key FOR e IN map_entries(is_null) IF e.value])
    FROM checked_for_null
    UNION ALL
    SELECT model, 'unique', if(model = 'products', 'product_id', 'event_id')
    FROM {{dq_repeated_keys}}
    UNION ALL
    SELECT 'daily_revenue', 'unique', 'event_date'
    FROM revenue GROUP BY event_date HAVING count(event_date) > 1
    UNION ALL
    SELECT 'funnel_conversion', 'unique', 'session_date'
    FROM funnel GROUP BY session_date HAVING count(session_date) > 1
    UNION ALL SELECT model, 'accepted_values', column_name FROM {{dq_accepted_values}}
    UNION ALL SELECT 'stg_events', 'relationships', 'product_id' FROM {{dq_unknown_products}}
    UNION ALL SELECT 'stg_events', 'cart_values', '' FROM {{dq_cart_values}}
    UNION ALL SELECT 'stg_events', 'category_match', '' FROM {{dq_category_mismatch}}
    UNION ALL SELECT 'top_products', 'grain', '' FROM {{dq_top_products_grain}}
), declared AS (
    SELECT model, test, unnest(column_names) AS column_name
    FROM (VALUES
        ('stg_events', 'unique', ['event_id']),
        ('stg_events', 'not_null',
            ['event_id', 'event_type', 'user_id', 'session_id', 'product_id']),
        ('stg_events', 'accepted_values', ['event_type']),
        ('stg_events', 'relationships', ['product_id']),
        ('stg_events', 'cart_values', ['']),
        ('stg_events', 'category_match', ['']),
        ('stg_quarantined_events', 'not_null', ['error_message', 'quarantined_at']),
        ('stg_ingest_runs', 'not_null', ['batch_id', 'events_read', 'ingested_at']),
        ('daily_revenue', 'unique', ['event_date']),
        ('daily_revenue', 'not_null', ['event_date', 'gross_revenue']),
        ('funnel_conversion', 'unique', ['session_date']),
        ('funnel_conversion', 'not_null',
            ['session_date', 'total_sessions', 'sessions_with_page_view']),
        ('top_products', 'not_null', ['event_date', 'product_id', 'gross_revenue']),
        ('top_products', 'grain', ['']),
        ('products', 'unique', ['product_id']),
        ('products', 'not_null', ['product_id', 'product_category', 'price']),
        ('products', 'accepted_values', ['product_category'])
    ) AS tests (model, test, column_names)
)
SELECT model, test, column_name, count(failures.model) AS failures
FROM declared LEFT JOIN failures USING (model, test, column_name)
GROUP BY ALL

SELECT event_date, product_id, count(*) AS row_count
FROM {{top_products}}
GROUP BY ALL
HAVING row_count > 1

SELECT
    product_id, product_category, price,
    count(*) FILTER (NOT in_file) AS stored_copies,
    count(*) FILTER (in_file) AS file_copies
FROM (
    SELECT *, false AS in_file FROM products
    UNION ALL
    SELECT *, true FROM {{load_product_seed}}
)
GROUP BY ALL
HAVING stored_copies <> file_copies

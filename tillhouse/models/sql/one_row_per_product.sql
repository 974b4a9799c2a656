SELECT
    product_id,
    min(product_category) AS product_category,
    min(price) AS list_price,
    count(*) AS listings
FROM products
GROUP BY product_id

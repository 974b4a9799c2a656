WITH records AS (
    SELECT
        row_number() OVER (
            ORDER BY product_id NULLS LAST, product_category NULLS LAST, price NULLS LAST
        ) AS place,
        string_split(array_to_string([
            if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
            FOR f IN [product_id, product_category, price::VARCHAR]
        ], ','), chr(10)) AS lines
    FROM products
)
SELECT 1::BIGINT AS line_no, 'product_id,product_category,price' AS line_text
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY place, part), line_text
FROM (SELECT place, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS part FROM records)

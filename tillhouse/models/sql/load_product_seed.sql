WITH split AS (
    SELECT regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM catalog_lines
    WHERE line_no > (SELECT min(line_no) FROM catalog_lines)
), unquoted AS (
    SELECT [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN fields] AS fields
    FROM split
    WHERE len(fields) = 3
)
SELECT
    fields[1] AS product_id,
    fields[2] AS product_category,
    CASE WHEN regexp_full_match(fields[3], ' *[+-]?(\d+\.?\d*|\.\d+) *')
        THEN fields[3]::DOUBLE END AS price
FROM unquoted

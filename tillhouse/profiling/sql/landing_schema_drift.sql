WITH objects AS MATERIALIZED (
    SELECT batch_id, line_id, doc, count(*) OVER (PARTITION BY batch_id) AS batch_objects
    FROM {{judged_batch_lines}}
    WHERE verdict NOT IN ('malformed_json', 'not_an_object')
), members AS (
    SELECT
        batch_id,
        batch_objects,
        member.key AS json_key,
        CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(member.type)
        END AS json_type
    FROM objects, json_each(doc) AS member
    QUALIFY row_number() OVER (PARTITION BY line_id, member.key ORDER BY member.id DESC) = 1
)
SELECT
    batch_id, json_key, json_type,
    count(*) AS line_count,
    count(*) / any_value(batch_objects) AS line_share,
    min(batch_id) OVER (PARTITION BY json_key, json_type) AS first_batch_id
FROM members
GROUP BY batch_id, json_key, json_type

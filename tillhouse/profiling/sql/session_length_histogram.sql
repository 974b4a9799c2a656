WITH lengths AS (
    SELECT count(*) AS session_length FROM raw_events WHERE session_id IS NOT NULL
    GROUP BY session_id
)
SELECT
    session_length,
    count(*) AS sessions,
    count(*) / sum(count(*)) OVER () AS session_share,
    sum(count(*)) OVER (ORDER BY session_length) / sum(count(*)) OVER () AS cumulative_share
FROM lengths
GROUP BY session_length

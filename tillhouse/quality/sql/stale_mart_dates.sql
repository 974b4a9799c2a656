WITH merged AS MATERIALIZED {{events_with_feed}},
stored AS {{all_mart_rows}},
fresh AS (WITH raw_events AS (SELECT * FROM merged) SELECT * FROM {{all_mart_rows}})
SELECT
    coalesce(stored.model, fresh.model) AS model,
    coalesce(stored.mart_date, fresh.mart_date) AS mart_date,
    count(*) FILTER (stored.model IS NULL) AS missing_rows,
    count(*) FILTER (fresh.model IS NULL) AS surplus_rows,
    count(*) FILTER (
        stored.model = fresh.model AND (
            stored.counts IS DISTINCT FROM fresh.counts
            OR round(stored.revenue, 3) IS DISTINCT FROM round(fresh.revenue, 3)
        )
    ) AS changed_rows
FROM stored FULL JOIN fresh
    ON stored.model = fresh.model
    AND stored.mart_date IS NOT DISTINCT FROM fresh.mart_date
    AND stored.product IS NOT DISTINCT FROM fresh.product
GROUP BY 1, 2
HAVING missing_rows + surplus_rows + changed_rows > 0

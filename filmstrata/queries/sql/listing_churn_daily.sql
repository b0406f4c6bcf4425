WITH daily AS (
    SELECT day, list(DISTINCT id) AS ids, count(DISTINCT id) FILTER (day = debut) AS debuts,
        lag(day) OVER (ORDER BY day) AS previous_date,
        lag(list(DISTINCT id), 1, []) OVER (ORDER BY day) AS previous_ids
    FROM (SELECT *, min(day) OVER (PARTITION BY id) AS debut FROM stamped)
    GROUP BY day
)
SELECT day AS ingestion_date, previous_date, len(ids) AS listed, debuts,
    len(list_intersect(ids, previous_ids)) AS stayed, listed - debuts - stayed AS returned,
    len(previous_ids) - stayed AS dropped
FROM daily

WITH local_rows AS (
    SELECT id, ingestion_timestamp AS stamp,
        timezone('America/Mexico_City', timezone('UTC', ingestion_timestamp)) AS local_time,
        local_time::DATE AS local_date, hour(local_time) = 8 AS on_time
    FROM stamped
),
calendar AS (
    SELECT unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE
        AS local_date
    FROM local_rows
)
SELECT local_date, count(DISTINCT stamp) AS run_count, count(DISTINCT id) AS movie_count,
    count(DISTINCT stamp) FILTER (on_time) AS on_time_runs,
    min(stamp) FILTER (on_time) AS first_on_time, on_time_runs = 0 AS missed
FROM calendar
LEFT JOIN local_rows USING (local_date)
WHERE dayname(local_date) IN ('Monday', 'Friday')
GROUP BY local_date

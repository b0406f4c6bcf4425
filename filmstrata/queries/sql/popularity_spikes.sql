SELECT *, popularity / baseline AS ratio
FROM (
    SELECT id, ingestion_timestamp, popularity, avg(popularity) OVER past_week AS baseline,
        count(*) OVER past_week AS baseline_count
    FROM snapshots
    WHERE popularity IS NOT NULL
    WINDOW past_week AS (
        PARTITION BY id ORDER BY ingestion_timestamp
        RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
WHERE baseline_count >= 3 AND baseline > 0 AND popularity > 3 * baseline

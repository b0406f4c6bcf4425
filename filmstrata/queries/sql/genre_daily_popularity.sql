SELECT *, avg(mean_popularity) OVER (
    PARTITION BY genre ORDER BY ingestion_date RANGE INTERVAL 6 DAY PRECEDING
) AS week_mean
FROM (
    SELECT genre, day AS ingestion_date, count(*) AS row_count, count(DISTINCT id) AS movie_count,
        avg(popularity) AS mean_popularity
    FROM recent_mentions
    GROUP BY genre, day
)

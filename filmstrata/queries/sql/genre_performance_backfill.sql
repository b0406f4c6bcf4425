WITH seen AS (
    SELECT *
    FROM generate_series(
        TIMESTAMP '2026-04-03 15:00:00', TIMESTAMP '2026-06-01 15:00:00', INTERVAL 1 DAY
    ) AS refreshes(as_of)
    JOIN trusted ON ingestion_timestamp BETWEEN as_of - INTERVAL 30 DAY AND as_of
    WHERE dayname(as_of) IN ('Monday', 'Friday')
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY ingestion_timestamp DESC) = 1
)
SELECT as_of, genre, count(DISTINCT id) AS total_peliculas, avg(popularity) AS mean_popularity,
    avg(vote_average) AS mean_rating,
    mean_popularity * 0.4 + mean_rating * 10 * 0.4 + avg(vote_count) / 100 * 0.2 AS score
FROM (SELECT *, unnest(pieces) AS genre FROM seen)
GROUP BY as_of, genre

WITH RECURSIVE survivors AS (
    SELECT genre, popularity, 0 AS removals FROM movie_genres WHERE popularity IS NOT NULL
    UNION ALL
    SELECT genre, popularity, removals + 1
    FROM (
        SELECT *, abs(popularity - avg(popularity) OVER own) > 3 * stddev_pop(popularity) OVER own
            AS is_outlier
        FROM survivors
        WINDOW own AS (PARTITION BY genre)
    )
    QUALIFY bool_or(is_outlier) OVER (PARTITION BY genre) AND NOT is_outlier
)
SELECT genre, max(count(*)) OVER (PARTITION BY genre) AS movie_count, count(*) AS kept_count,
    removals AS rounds, avg(popularity) AS typical_popularity, stddev_pop(popularity) AS spread
FROM survivors
GROUP BY genre, removals
QUALIFY removals = max(removals) OVER (PARTITION BY genre)

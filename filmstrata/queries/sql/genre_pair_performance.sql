WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS genre_size, count(DISTINCT id) OVER () AS total
    FROM movie_genres
    WHERE genre NOT IN ('', 'Unknown')
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count,
    count(*) * max(a.total) / max(a.genre_size * b.genre_size) AS lift,
    avg(a.popularity) AS mean_popularity, avg(a.vote_average) AS mean_rating
FROM members AS a
JOIN members AS b ON a.id = b.id AND a.genre < b.genre
GROUP BY a.genre, b.genre

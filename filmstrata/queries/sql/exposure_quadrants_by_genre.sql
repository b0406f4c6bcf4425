SELECT genre, count(*) AS movie_count,
    count(*) FILTER (is_popular AND is_poor) AS overexposed,
    count(*) FILTER (is_popular AND NOT is_poor) AS hits,
    count(*) FILTER (NOT is_popular AND NOT is_poor) AS hidden_gems,
    count(*) FILTER (NOT is_popular AND is_poor) AS weak,
    count(*) FILTER (popularity IS NULL OR vote_average IS NULL) AS unknown_count,
    count(*) FILTER (is_popular AND is_poor) / movie_count AS overexposed_share
FROM (
    SELECT *,
        popularity > catalog_popularity AS is_popular,
        vote_average < catalog_rating AS is_poor
    FROM movie_genres
)
GROUP BY genre

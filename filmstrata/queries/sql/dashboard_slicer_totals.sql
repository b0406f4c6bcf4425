WITH facets AS (
    SELECT id, popularity, vote_average, original_language, year(release_date) // 10 * 10 AS decade,
        unnest(coalesce(pieces, [NULL])) AS genre
    FROM movies
),
members AS (
    SELECT DISTINCT slice_name, id, popularity, vote_average,
        if('g' IN slice_name, genre, NULL) AS genre,
        if('l' IN slice_name, original_language, NULL) AS original_language,
        if('d' IN slice_name, decade, NULL)::INTEGER AS decade
    FROM (
        SELECT *, unnest(['gld', 'gl-', 'g-d', 'g--', '-ld', '-l-', '--d', '---']) AS slice_name
        FROM facets
    )
)
SELECT slice_name, genre, original_language, decade, count(*) AS movie_count,
    avg(popularity) AS mean_popularity, avg(vote_average) AS mean_rating
FROM members
GROUP BY ALL

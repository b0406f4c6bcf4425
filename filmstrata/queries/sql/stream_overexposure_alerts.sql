SELECT *
FROM (
    SELECT source_file, line_no, id, popularity, vote_average,
        (SELECT avg(popularity) FROM movies) AS mean_popularity,
        (SELECT avg(vote_average) FROM movies) AS mean_rating,
        id IN (SELECT id FROM movies) AS in_ranking
    FROM incoming
    WHERE passes
)
WHERE popularity > mean_popularity AND vote_average < mean_rating

SELECT window_end, genre, count(*) AS row_count, avg(popularity) AS mean_popularity,
    max(popularity) AS max_popularity, avg(vote_average) AS mean_rating
FROM (
    SELECT *, day + to_days(unnest(range(1, 31))::INTEGER) AS window_end
    FROM (SELECT day, popularity, vote_average, unnest(pieces) AS genre FROM trusted)
)
GROUP BY window_end, genre

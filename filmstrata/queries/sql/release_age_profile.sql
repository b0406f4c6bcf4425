SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'upcoming' WHEN age <= 30 THEN 'new'
        WHEN age <= 365 THEN 'recent' ELSE 'back_catalog' END AS age_band,
    count(*) AS movie_count, quantile_cont(popularity, 0.5) AS median_popularity,
    quantile_cont(popularity, 0.9) AS p90_popularity, avg(vote_average) AS mean_rating
FROM (SELECT *, day - release_date::DATE AS age FROM movies)
GROUP BY age_band

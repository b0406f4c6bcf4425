WITH foreign_lists AS (
    SELECT genres
    FROM (SELECT genres, trim(unnest(string_split(genres, ',')), ' ') AS genre FROM silver_movies)
    WHERE genre NOT IN ('', 'Unknown') AND genre NOT IN (SELECT genre_name FROM genre_map)
),
violations AS (
    SELECT 'few_votes' AS rule_name, id FROM silver_movies WHERE coalesce(vote_count, 0) < 100
    UNION ALL
    SELECT 'no_stamp', id FROM silver_movies WHERE ingestion_timestamp IS NULL
    UNION ALL
    SELECT 'wrong_date', id FROM silver_movies
    WHERE ingestion_date IS DISTINCT FROM ingestion_timestamp::DATE
    UNION ALL
    SELECT 'wrong_audience_score', id FROM silver_movies
    WHERE audience_score IS DISTINCT FROM coalesce(trunc(vote_average * 10), 0)
    UNION ALL
    SELECT 'foreign_genre', id FROM silver_movies SEMI JOIN foreign_lists USING (genres)
    UNION ALL
    SELECT 'replayed', id FROM stamped
    QUALIFY row_number() OVER (PARTITION BY id, ingestion_timestamp) > 1
)
SELECT rule_name, count(id) AS row_count, count(DISTINCT id) AS movie_count
FROM unnest([
    'few_votes', 'no_stamp', 'wrong_date', 'wrong_audience_score', 'foreign_genre', 'replayed'
]) AS rules(rule_name)
LEFT JOIN violations USING (rule_name)
GROUP BY rule_name

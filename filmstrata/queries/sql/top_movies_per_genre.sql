SELECT genre,
    (row_number() OVER (PARTITION BY genre ORDER BY score_recomendacion DESC, id))::INTEGER
        AS position,
    id, title, score_recomendacion
FROM movie_genres
WHERE score_recomendacion IS NOT NULL
QUALIFY position <= 10

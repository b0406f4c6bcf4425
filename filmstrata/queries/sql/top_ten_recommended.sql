SELECT (row_number() OVER (ORDER BY score_recomendacion DESC NULLS LAST, id))::INTEGER AS position,
    id, title, genres, release_date, original_language, popularity, vote_average, vote_count,
    ingestion_timestamp, score_recomendacion
FROM movies
QUALIFY position <= 10

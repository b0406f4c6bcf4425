SELECT id, title, genres, release_date, original_language, popularity, vote_average, vote_count,
    ingestion_timestamp, score_recomendacion
FROM movies

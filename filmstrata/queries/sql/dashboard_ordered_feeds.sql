SELECT feed, item, rank() OVER (PARTITION BY feed ORDER BY sort_value DESC NULLS LAST) AS position,
    sort_value
FROM (
    SELECT 'genres' AS feed, genre AS item, score_desempeno AS sort_value FROM genre_performance
    UNION ALL SELECT 'ranking', id::VARCHAR, score_recomendacion FROM movies
    UNION ALL SELECT 'overexposed', id::VARCHAR, popularity FROM overexposed
    UNION ALL SELECT 'trend', genre, cambio_popularidad FROM genre_trend
)

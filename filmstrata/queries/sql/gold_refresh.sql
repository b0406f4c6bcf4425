SELECT 'gold_performance_genero' AS table_name, count(*) AS row_count FROM genre_performance
UNION ALL SELECT 'gold_ranking_peliculas', count(*) FROM movies
UNION ALL SELECT 'gold_peliculas_sobreexpuestas', count(*) FROM overexposed
UNION ALL SELECT 'gold_tendencia_generos', count(*) FROM genre_trend

SELECT count(*) AS total_peliculas, avg(vote_average) AS calificacion_promedio,
    avg(popularity) AS popularidad_promedio,
    (SELECT count(*) FROM genre_performance) AS total_generos,
    (SELECT count(*) FROM overexposed) AS total_sobreexpuestas
FROM movies

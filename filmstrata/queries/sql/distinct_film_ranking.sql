SELECT cluster_id, id, title, score_recomendacion, count(*) OVER film AS ranked_ids
FROM movies
JOIN film_clusters USING (id)
WINDOW film AS (PARTITION BY cluster_id)
QUALIFY row_number() OVER (film ORDER BY score_recomendacion DESC NULLS LAST, id) = 1

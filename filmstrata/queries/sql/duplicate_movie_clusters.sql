SELECT * FROM film_clusters

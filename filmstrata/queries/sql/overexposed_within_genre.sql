SELECT genre, id, title, popularity, vote_average,
    avg(popularity) OVER (PARTITION BY genre) AS genre_popularity,
    avg(vote_average) OVER (PARTITION BY genre) AS genre_rating
FROM movie_genres
QUALIFY popularity > genre_popularity AND vote_average < genre_rating

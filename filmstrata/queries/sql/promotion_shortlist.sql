SELECT id, title, genres, count(*)::INTEGER AS growing_genres, score
FROM movie_genres
JOIN genre_ends USING (genre)
WHERE closing > opening AND score IS NOT NULL AND id NOT IN (SELECT id FROM overexposed)
GROUP BY ALL

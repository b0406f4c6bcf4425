SELECT id, genre, title, min(place)::INTEGER AS first_position, count(*)::INTEGER AS mentions,
    count(*) / max(len(pieces)) AS weight
FROM (SELECT *, unnest(pieces) AS genre, generate_subscripts(pieces, 1) AS place FROM movies)
GROUP BY ALL

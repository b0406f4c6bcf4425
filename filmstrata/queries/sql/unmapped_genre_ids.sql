SELECT genre_id, count(*) AS mention_count, count(DISTINCT id) AS movie_count,
    count(DISTINCT source_file) AS file_count, min(id) AS example_id
FROM (SELECT *, unnest(genre_ids) AS genre_id FROM bronze_records)
ANTI JOIN genre_map USING (genre_id)
WHERE genre_id IS NOT NULL
GROUP BY genre_id

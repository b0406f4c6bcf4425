SELECT run_at, coalesce(sum(copies), 0)::BIGINT AS record_count, count(id) AS movie_count,
    count(id) FILTER (copies > 1) AS repeated_movies
FROM (SELECT DISTINCT run_at FROM complete_pages)
LEFT JOIN (SELECT run_at, id, count(*) AS copies FROM json_records GROUP BY ALL) USING (run_at)
GROUP BY run_at

SELECT ingestion_timestamp::DATE AS partition_date, sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after, sum(copies - 1)::BIGINT AS rows_removed,
    count(DISTINCT id) AS movie_count
FROM (SELECT *, count(*) AS copies FROM silver_movies GROUP BY ALL)
GROUP BY partition_date

SELECT id, title, original_title, release_date, original_language, genres, popularity, vote_average,
    vote_count, audience_score, adult, overview, source_page, ingestion_timestamp, ingestion_date,
    (SELECT count(DISTINCT ingestion_timestamp) FROM recent WHERE recent.id = movies.id)
        AS snapshot_count
FROM movies

SELECT id, title, genres, release_date, popularity, vote_average, vote_count, ingestion_timestamp
FROM overexposed

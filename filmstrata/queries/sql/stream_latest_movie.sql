SELECT id, title, genres, popularity, vote_average, vote_count,
    min(ingestion_timestamp) OVER (PARTITION BY id) AS first_seen, ingestion_timestamp AS last_seen,
    max(popularity) OVER (PARTITION BY id) AS peak_popularity
FROM trusted
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC) = 1

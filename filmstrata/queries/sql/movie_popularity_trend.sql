SELECT id, count(DISTINCT day) AS days_observed,
    first(popularity ORDER BY ingestion_timestamp) AS first_popularity,
    last(popularity ORDER BY ingestion_timestamp) AS last_popularity,
    last_popularity - first_popularity AS popularity_change,
    max(popularity) AS peak_popularity,
    last(vote_count ORDER BY ingestion_timestamp) - first(vote_count ORDER BY ingestion_timestamp)
        AS votes_gained,
    votes_gained / (epoch(max(ingestion_timestamp) - min(ingestion_timestamp)) / 86400)
        AS votes_per_day
FROM recent
GROUP BY id
HAVING days_observed >= 2

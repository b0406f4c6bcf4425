SELECT id, ingestion_timestamp, vote_count,
    lag(ingestion_timestamp) OVER history AS previous_timestamp,
    lag(vote_count) OVER history - vote_count AS votes_lost
FROM snapshots
WHERE vote_count IS NOT NULL
WINDOW history AS (PARTITION BY id ORDER BY ingestion_timestamp)
QUALIFY votes_lost > 0

SELECT source_file, line_no, arrived.id, stamp AS ingestion_timestamp,
    known.ingestion_timestamp AS previous_timestamp, known.popularity AS previous_popularity,
    arrived.popularity - known.popularity AS popularity_change,
    arrived.vote_count - known.vote_count AS new_votes
FROM (FROM incoming WHERE id IS NOT NULL AND stamp IS NOT NULL) AS arrived
ASOF LEFT JOIN snapshots AS known ON known.id = arrived.id AND known.ingestion_timestamp < stamp

WITH offers AS (
    SELECT id, title, popularity, vote_average, vote_count, ingestion_timestamp,
        NULL AS source_file, NULL AS line_no
    FROM stamped
    UNION ALL
    SELECT id, title, popularity, vote_average, vote_count, stamp, source_file, line_no
    FROM first_in_run
)
SELECT * EXCLUDE (source_file, line_no),
    CASE WHEN source_file IS NULL THEN 'unchanged'
        WHEN id IN (SELECT id FROM stamped) THEN 'updated' ELSE 'inserted' END AS action
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY ingestion_timestamp DESC, source_file NULLS FIRST
) = 1

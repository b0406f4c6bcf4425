SELECT * EXCLUDE (source_file),
    round((popularity * 0.4::DOUBLE + vote_average * 10 * 0.4::DOUBLE
        + (vote_count // 100) * 0.2::DOUBLE) * 100) / 100 AS score_recomendacion
FROM (
    SELECT id, title, popularity, vote_average, vote_count, ingestion_timestamp, NULL AS source_file
    FROM trusted
    UNION ALL
    SELECT id, title, popularity, vote_average, vote_count, stamp, source_file
    FROM first_in_file
    WHERE kind = 'record'
)
WHERE ingestion_timestamp >= TIMESTAMP '2026-06-01 15:00:00' - INTERVAL 30 DAY
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY ingestion_timestamp DESC, source_file NULLS FIRST
) = 1

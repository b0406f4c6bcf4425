WITH traced AS (
    SELECT source_file, wanted.id AS expected_id, held.id AS found_id,
        wanted.popularity IS DISTINCT FROM held.popularity
            OR wanted.vote_average IS DISTINCT FROM held.vote_average
            OR wanted.vote_count IS DISTINCT FROM held.vote_count AS differs
    FROM first_in_file AS wanted
    LEFT JOIN snapshots AS held ON held.id = wanted.id AND held.ingestion_timestamp = wanted.stamp
    WHERE kind = 'record'
)
SELECT source_file, count(expected_id) AS expected_rows, count(found_id) AS found_rows,
    count(found_id) FILTER (differs) AS differing_rows,
    CASE WHEN expected_rows = 0 THEN 'empty' WHEN found_rows = 0 THEN 'not_loaded'
        WHEN found_rows < expected_rows THEN 'partial' WHEN differing_rows > 0 THEN 'differs'
        ELSE 'loaded' END AS status
FROM (SELECT DISTINCT source_file FROM bronze_records)
LEFT JOIN traced USING (source_file)
GROUP BY source_file

WITH marked AS (
    SELECT *, row_number() OVER course AS snapshot_no, count(*) OVER (PARTITION BY id) AS total
    FROM snapshots
    WINDOW course AS (PARTITION BY id ORDER BY ingestion_timestamp)
    QUALIFY snapshot_no = 1 OR title IS DISTINCT FROM lag(title) OVER course
        OR genres IS DISTINCT FROM lag(genres) OVER course
)
SELECT id, row_number() OVER course AS version_no, title, genres, ingestion_timestamp AS valid_from,
    lead(ingestion_timestamp) OVER course AS valid_to,
    coalesce(lead(snapshot_no) OVER course, total + 1) - snapshot_no AS snapshot_count
FROM marked
WINDOW course AS (PARTITION BY id ORDER BY ingestion_timestamp)

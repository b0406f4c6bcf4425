WITH seen AS (
    SELECT as_of, id, score_recomendacion AS points
    FROM unnest(['2026-05-29 15:00:00', '2026-06-01 15:00:00']::TIMESTAMP[]) AS refreshes(as_of)
    JOIN trusted ON ingestion_timestamp BETWEEN as_of - INTERVAL 30 DAY AND as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY ingestion_timestamp DESC) = 1
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY as_of ORDER BY points DESC) AS place
    FROM seen
    WHERE points IS NOT NULL
)
SELECT id, earlier.place AS previous_rank, later.place AS current_rank,
    earlier.points AS previous_score, later.points AS current_score,
    earlier.place - later.place AS places_gained,
    CASE WHEN earlier.place IS NULL THEN 'entered' WHEN later.place IS NULL THEN 'left'
        WHEN places_gained > 0 THEN 'up' WHEN places_gained < 0 THEN 'down'
        ELSE 'same' END AS movement
FROM (FROM ranked WHERE month(as_of) = 5) AS earlier
FULL JOIN (FROM ranked WHERE month(as_of) = 6) AS later USING (id)

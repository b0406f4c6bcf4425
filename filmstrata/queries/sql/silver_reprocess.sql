SELECT id, ingestion_timestamp, title, popularity, vote_average, vote_count,
    count(*) AS copies, 'silver' AS origin
FROM stamped
WHERE ingestion_timestamp NOT IN (SELECT stamp FROM incoming WHERE stamp IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT id, stamp, title, popularity, vote_average, vote_count, 1, 'bronze' FROM first_in_run

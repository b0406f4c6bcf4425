SELECT source_file, announcements,
    coalesce(status, if(accepted, 'missing', 'ignored')) AS status,
    coalesce(records_processed, 0) AS records_processed
FROM (
    SELECT object_key AS source_file, accepted, count(*) AS announcements
    FROM announced
    WHERE object_key IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN file_outcomes USING (source_file)

WITH documents AS (
    SELECT source_file, document,
        ['id', 'title', 'original_title', 'release_date', 'original_language', 'genre_ids',
         'popularity', 'vote_average', 'vote_count', 'adult', 'overview', 'source_page',
         'ingestion_timestamp'] AS wanted
    FROM filled_lines
    WHERE document IS NOT NULL
)
SELECT field_name,
    CASE coalesce(json_type(document, '$."' || field_name || '"'), 'absent')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' WHEN 'absent' THEN 'absent'
        ELSE 'number' END AS json_type,
    count(*) AS record_count,
    count(DISTINCT source_file) AS file_count,
    list_contains(wanted, field_name) AS expected
FROM (SELECT *, unnest(list_distinct(json_keys(document) || wanted)) AS field_name FROM documents)
GROUP BY ALL

SELECT source_file, min(source_file) OVER (PARTITION BY content) AS original_file, line_count,
    records_processed AS doubled_rows
FROM (
    SELECT source_file, count(*) AS line_count,
        list(line_no || ' ' || line_text ORDER BY line_no) AS content
    FROM bronze_lines
    GROUP BY source_file
)
JOIN file_outcomes USING (source_file)
WHERE status = 'loaded'
QUALIFY source_file <> original_file

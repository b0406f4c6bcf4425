SELECT source_file, line_no, id,
    CASE WHEN coalesce(vote_count, 0) < 100 THEN 'too_few_votes' WHEN id IS NULL THEN 'no_id'
        WHEN title IS NULL THEN 'no_title' WHEN line_no > first_line THEN 'duplicate'
        ELSE 'kept' END AS outcome,
    if(outcome = 'duplicate', first_line, NULL) AS kept_line_no
FROM (
    SELECT *, min(line_no) FILTER (passes) OVER (PARTITION BY source_file, id) AS first_line
    FROM incoming
)

SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
    null_count / row_count AS null_share, null_share <= 0.05 AS passes
FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_movies)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name

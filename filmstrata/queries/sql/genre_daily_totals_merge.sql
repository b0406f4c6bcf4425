SELECT genre, day AS ingestion_date, count(*) FILTER (NOT is_new) AS old_rows,
    count(*) FILTER (is_new) AS new_rows, avg(popularity) AS mean_popularity
FROM (
    SELECT unnest(pieces) AS genre, day, popularity, false AS is_new FROM trusted
    UNION ALL
    SELECT trim(unnest(string_split(genres, ',')), ' '), stamp::DATE, popularity, true
    FROM first_in_file
    WHERE kind = 'record' AND stamp IS NOT NULL
)
GROUP BY genre, day

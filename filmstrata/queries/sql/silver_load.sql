SELECT source_file, id, title, original_title, released AS release_date, original_language, genres,
    popularity, vote_average, vote_count, audience_score, adult, overview, source_page,
    stamp AS ingestion_timestamp, stamp::DATE AS ingestion_date
FROM first_in_file
WHERE kind = 'line' AND source_file LIKE '1bronce/movies/popular/%.json'

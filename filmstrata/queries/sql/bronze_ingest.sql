SELECT id, title, original_title, release_date, original_language, genre_ids, popularity,
    vote_average, vote_count, adult, overview, page_no AS source_page, run_at AS ingestion_timestamp
FROM json_records
WHERE kind = 'page'

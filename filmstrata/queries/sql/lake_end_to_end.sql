SELECT id, title, genres, original_language, popularity, vote_average, vote_count,
    run_at AS ingestion_timestamp,
    round((popularity * 0.4::DOUBLE + vote_average * 10 * 0.4::DOUBLE
        + (vote_count // 100) * 0.2::DOUBLE) * 100) / 100 AS score_recomendacion
FROM cleaned
WHERE kind = 'page' AND passes AND run_at >= TIMESTAMP '2026-06-01 15:00:00' - INTERVAL 30 DAY
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_at DESC, page_no, place) = 1

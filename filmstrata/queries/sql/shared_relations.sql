-- Relations that the statements in this folder build on. They are written for plainness, not speed,
-- and on purpose take another route than the Spark plans wherever there is one.
WITH
stamped AS (
    SELECT *,
        ingestion_timestamp::DATE AS day,
        date_trunc('week', ingestion_timestamp)::DATE AS week
    FROM silver_movies
    WHERE ingestion_timestamp IS NOT NULL
),
snapshots AS (SELECT DISTINCT * FROM stamped),
trusted AS (
    SELECT *,
        [trim(piece, ' ') FOR piece IN string_split(genres, ',')] AS pieces,
        popularity * 0.4::DOUBLE + vote_average * 10 * 0.4::DOUBLE
            + (vote_count // 100) * 0.2::DOUBLE AS score,
        round(score * 100) / 100 AS score_recomendacion
    FROM stamped
    WHERE vote_count >= 100
),
recent AS (
    SELECT * FROM trusted
    WHERE ingestion_timestamp >= TIMESTAMP '2026-06-01 15:00:00' - INTERVAL 30 DAY
),
recent_mentions AS (SELECT *, unnest(pieces) AS genre FROM recent),
movies AS (
    SELECT *,
        avg(popularity) OVER () AS catalog_popularity,
        avg(vote_average) OVER () AS catalog_rating
    FROM (
        SELECT * FROM recent
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC) = 1
    )
),
movie_genres AS (SELECT *, unnest(list_distinct(pieces)) AS genre FROM movies),
overexposed AS (
    SELECT * FROM movies WHERE popularity > catalog_popularity AND vote_average < catalog_rating
),
genre_performance AS (
    SELECT genre,
        count(DISTINCT id) AS total_peliculas,
        round(avg(popularity) * 100) / 100 AS popularidad_promedio,
        round(max(popularity) * 100) / 100 AS popularidad_maxima,
        round(avg(vote_average) * 100) / 100 AS calificacion_promedio,
        round(avg(vote_count) * 100) / 100 AS votos_promedio,
        round((avg(popularity) * 0.4 + avg(vote_average) * 10 * 0.4 + avg(vote_count) / 100 * 0.2)
            * 100) / 100 AS score_desempeno
    FROM (SELECT *, unnest(pieces) AS genre FROM movies)
    GROUP BY genre
),
genre_ends AS (
    SELECT genre, first(level ORDER BY day) AS opening, last(level ORDER BY day) AS closing,
        count(*) AS day_count
    FROM (SELECT genre, day, avg(popularity) AS level FROM recent_mentions GROUP BY ALL)
    GROUP BY genre
),
genre_trend AS (
    SELECT genre,
        round(opening * 100) / 100 AS popularidad_inicial,
        round(closing * 100) / 100 AS popularidad_reciente,
        round((popularidad_reciente - popularidad_inicial) * 100) / 100 AS cambio_popularidad,
        day_count AS dias_observados
    FROM genre_ends
    WHERE day_count >= 2
),
good_pages AS (
    SELECT DISTINCT run_at, page_no, body
    FROM api_pages
    WHERE page_no BETWEEN 1 AND 5 AND http_status < 400
        AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
complete_pages AS (
    SELECT run_at, page_no, json_extract(body, '$.results[*]') AS results
    FROM good_pages
    QUALIFY count(*) OVER (PARTITION BY run_at) = 5
),
page_documents AS (
    SELECT run_at, page_no, generate_subscripts(results, 1) AS place, unnest(results) AS document
    FROM complete_pages
),
filled_lines AS (
    SELECT *,
        regexp_replace(trim(line_text, E' \t\r\n'), ',$', '') AS content,
        if(json_valid(content) AND starts_with(content, '{'), content::JSON, NULL) AS document
    FROM bronze_lines
    WHERE trim(line_text, E' \t\r\n') <> ''
),
judged_lines AS (
    SELECT *, count(*) OVER file - count(document) OVER file AS bad_lines,
        count(document) OVER file AS good_lines
    FROM filled_lines
    WINDOW file AS (PARTITION BY source_file)
),
json_records AS (
    SELECT * EXCLUDE (document),
        (document ->> 'id')::BIGINT AS id,
        document ->> 'title' AS title,
        document ->> 'original_title' AS original_title,
        document ->> 'release_date' AS release_date,
        document ->> 'original_language' AS original_language,
        CASE WHEN json_type(document, 'genre_ids') = 'ARRAY'
            THEN (document -> 'genre_ids')::BIGINT[] END AS genre_ids,
        (document ->> 'popularity')::DOUBLE AS popularity,
        (document ->> 'vote_average')::DOUBLE AS vote_average,
        (document ->> 'vote_count')::BIGINT AS vote_count,
        (document ->> 'adult')::BOOLEAN AS adult,
        document ->> 'overview' AS overview,
        (document ->> 'source_page')::INTEGER AS source_page,
        document ->> 'ingestion_timestamp' AS ingestion_timestamp
    FROM (
        SELECT 'page' AS kind, * FROM page_documents
        UNION ALL BY NAME
        SELECT 'line' AS kind, source_file, line_no, document FROM judged_lines WHERE bad_lines = 0
    )
),
cleaned AS (
    SELECT * EXCLUDE (release_date, ingestion_timestamp, genre_names),
        release_date AS release_text,
        ingestion_timestamp AS stamp_text,
        coalesce(
            try_strptime(trim(release_text), ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d', '%b %d, %Y']),
            try_cast(trim(release_text) AS TIMESTAMP)
        ) AS released,
        CASE WHEN regexp_matches(stamp_text, 'T.*[Z+-]')
            THEN make_timestamp(epoch_us(try_cast(trim(stamp_text) AS TIMESTAMPTZ)))
            ELSE try_cast(trim(stamp_text) AS TIMESTAMP)
        END AS stamp,
        CASE WHEN genre_ids IS NULL THEN 'Unknown' ELSE coalesce(list_aggregate(
            [coalesce(genre_names[code], 'Unknown') FOR code IN genre_ids], 'string_agg', ', '
        ), '') END AS genres,
        coalesce(len([1 FOR code IN genre_ids IF genre_names[code] IS NULL]), 0) AS nameless,
        coalesce(trunc(vote_average * 10)::BIGINT, 0) AS audience_score,
        coalesce(vote_count >= 100 AND id IS NOT NULL AND title IS NOT NULL, false) AS passes
    FROM (
        SELECT *,
            (SELECT map_from_entries(list((genre_id, genre_name))) FROM genre_map) AS genre_names
        FROM (SELECT 'record' AS kind, * FROM bronze_records UNION ALL BY NAME FROM json_records)
    )
),
incoming AS (SELECT * FROM cleaned WHERE kind = 'record'),
first_in_file AS (
    SELECT * FROM cleaned
    WHERE passes AND kind <> 'page'
    QUALIFY row_number() OVER (PARTITION BY kind, source_file, id ORDER BY line_no) = 1
),
first_in_run AS (
    SELECT * FROM incoming
    WHERE passes AND stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, stamp ORDER BY source_file, line_no) = 1
),
file_outcomes AS (
    SELECT source_file,
        CASE WHEN source_file IN (SELECT source_file FROM judged_lines WHERE bad_lines > 0)
            THEN 'failed'
            WHEN survivors IS NULL THEN 'empty' ELSE 'loaded' END AS status,
        coalesce(survivors, 0) AS records_processed
    FROM (SELECT DISTINCT source_file FROM bronze_lines)
    LEFT JOIN (
        SELECT source_file, count(*) AS survivors
        FROM first_in_file
        WHERE kind = 'line'
        GROUP BY ALL
    ) USING (source_file)
    WHERE source_file LIKE '1bronce/movies/popular/%.json'
),
announced AS (
    SELECT event_id, received_at, position::INTEGER AS position,
        entry.s3.bucket.name AS bucket_name,
        url_decode(replace(entry.s3.object.key, '+', ' ')) AS object_key,
        coalesce(object_key LIKE '1bronce/movies/popular/%.json', false) AS accepted
    FROM (
        SELECT *, generate_subscripts(records, 1) AS position, unnest(records) AS entry
        FROM file_events
    )
),
film_clusters AS (
    WITH RECURSIVE
    films AS (
        SELECT id, release_date, nullif(lower(trim(title, ' ')), '') AS heading,
            if(trim(overview, ' ') <> '', overview, NULL) AS story
        FROM stamped
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC) = 1
    ),
    matches AS (
        SELECT id, min(id) OVER (PARTITION BY release_date, heading) AS other FROM films
        WHERE release_date IS NOT NULL AND heading IS NOT NULL
        UNION
        SELECT id, min(id) OVER (PARTITION BY story) FROM films WHERE story IS NOT NULL
    ),
    reach AS (
        SELECT id, id AS reached FROM films
        UNION
        SELECT links.other, reached
        FROM reach
        JOIN (FROM matches UNION SELECT other, id FROM matches) AS links USING (id)
        WHERE reached < links.other
    )
    SELECT id, min(reached) AS cluster_id, count(*) OVER (PARTITION BY min(reached)) AS cluster_size
    FROM reach
    GROUP BY id
),
silver_objects AS (
    SELECT try_strptime(
            regexp_extract(
                object_key, '^2silver/movies/(year=\d{4}/month=\d\d/day=\d\d)/[^/]+\.parquet$', 1
            ),
            'year=%Y/month=%m/day=%d'
        )::DATE AS partition_date, size_bytes, modified_at
    FROM lake_objects
    WHERE starts_with(object_key, '2silver/')
),
silver_partitions AS (
    SELECT partition_date, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
        max(size_bytes) AS largest_bytes, max(modified_at) AS last_modified
    FROM silver_objects
    GROUP BY partition_date
)

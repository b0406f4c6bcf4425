SELECT object_key, modified_at, min(received_at) AS first_notice,
    CASE WHEN first_notice IS NULL THEN 'unannounced'
        WHEN first_notice - modified_at > INTERVAL 300 SECOND THEN 'late'
        ELSE 'on_time' END AS status
FROM lake_objects
LEFT JOIN announced USING (object_key)
WHERE object_key LIKE '1bronce/movies/popular/%.json'
GROUP BY object_key, modified_at

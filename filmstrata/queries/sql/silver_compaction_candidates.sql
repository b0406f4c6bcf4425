SELECT partition_date, count(*) AS small_files, sum(size_bytes)::BIGINT AS small_bytes,
    small_files - greatest(ceil(small_bytes / (128 * 1024 * 1024)), 1)::BIGINT AS files_saved
FROM silver_objects
WHERE partition_date IS NOT NULL AND size_bytes < 128 * 1024 * 1024
GROUP BY partition_date
HAVING files_saved > 0

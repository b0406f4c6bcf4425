SELECT run_at::DATE AS run_date,
    CASE WHEN is_stored IS NULL THEN 'not_fetched'
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status >= 400 THEN 'http_error'
        ELSE 'unreadable_body' END AS cause,
    count(*) AS page_count,
    count(DISTINCT run_at) AS run_count
FROM (SELECT DISTINCT run_at, unnest([1, 2, 3, 4, 5]) AS page_no FROM api_pages)
ANTI JOIN good_pages USING (run_at, page_no)
LEFT JOIN (
    SELECT DISTINCT run_at, page_no, http_status, true AS is_stored FROM api_pages
) USING (run_at, page_no)
GROUP BY ALL

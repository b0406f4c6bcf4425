WITH runs AS (
    SELECT run_at, list(page_no) AS good,
        list_min([page FOR page IN [1, 2, 3, 4, 5] IF NOT list_contains(good, page)]) AS bad_page,
        sum(json_array_length(body, '$.results')) AS listed
    FROM (SELECT DISTINCT run_at FROM api_pages)
    LEFT JOIN good_pages USING (run_at)
    GROUP BY run_at
)
SELECT run_at,
    if(bad_page IS NULL, 'success', 'failed') AS status,
    bad_page AS first_bad_page,
    coalesce(bad_page - 1, 5) AS pages_processed,
    if(bad_page IS NULL, coalesce(listed, 0), 0)::BIGINT AS record_count,
    if(bad_page IS NULL, strftime(run_at, 'year=%Y/month=%m/day=%d'), NULL) AS output_folder
FROM runs

WITH gaps AS (
    SELECT received_at, received_at - lag(received_at) OVER (ORDER BY received_at) AS gap
    FROM announced
    WHERE accepted
)
SELECT min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS notice_count
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECOND) OVER (ORDER BY received_at) AS burst
    FROM gaps
)
GROUP BY burst

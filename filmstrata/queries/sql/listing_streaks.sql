WITH listed AS (
    SELECT id, day, min(source_page) AS page, dense_rank() OVER (ORDER BY day) AS day_no,
        day = max(day) OVER () AS is_final
    FROM stamped
    GROUP BY id, day
),
breaks AS (
    SELECT *, day_no - lag(day_no) OVER (PARTITION BY id ORDER BY day) > 1 AS after_gap FROM listed
)
SELECT id, min(day) AS first_day, max(day) AS last_day, count(*) AS days_listed,
    min(page) AS best_page, bool_or(is_final) AS ongoing
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id ORDER BY day) AS spell FROM breaks
)
GROUP BY id, spell

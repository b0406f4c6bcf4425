WITH members AS (
    SELECT DISTINCT id, min(week) OVER (PARTITION BY id) AS cohort_week,
        (week - cohort_week) // 7 AS weeks_later, max(week) OVER () AS final_week
    FROM stamped
),
grid AS (
    SELECT cohort_week, count(DISTINCT id) AS cohort_size,
        unnest(generate_series(0, (max(final_week) - cohort_week) // 7)) AS weeks_later
    FROM members
    GROUP BY cohort_week
)
SELECT cohort_week, weeks_later::INTEGER AS weeks_later, cohort_size, count(id) AS still_listed,
    count(id) / cohort_size AS retention
FROM grid
LEFT JOIN members USING (cohort_week, weeks_later)
GROUP BY cohort_week, weeks_later, cohort_size

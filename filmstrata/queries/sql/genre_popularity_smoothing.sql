WITH RECURSIVE
daily AS (
    SELECT genre, day, avg(popularity) AS level, max(day) OVER (PARTITION BY genre) AS final_day
    FROM (SELECT *, unnest(pieces) AS genre FROM trusted WHERE popularity IS NOT NULL)
    GROUP BY genre, day
),
course AS (
    SELECT genre, min(day) AS day, final_day, arg_min(level, day) AS observed,
        arg_min(level, day) AS smoothed, 0::DOUBLE AS growth
    FROM daily
    GROUP BY genre, final_day
    UNION ALL
    SELECT course.genre, course.day + 1, course.final_day, level,
        smoothed + growth + coalesce(0.3 * (level - smoothed - growth), 0),
        growth + coalesce(0.03 * (level - smoothed - growth), 0)
    FROM course
    LEFT JOIN daily ON daily.genre = course.genre AND daily.day = course.day + 1
    WHERE course.day < course.final_day
)
SELECT genre, day AS ingestion_date, observed, smoothed, growth, smoothed + 7 * growth AS week_ahead
FROM course

SELECT genre, count(*) AS days_observed, covar_pop(level, day_no) / var_pop(day_no) AS slope,
    avg(level) AS mean_level,
    if(min(level) = max(level), NULL, corr(level, day_no) ** 2) AS r_squared
FROM (
    SELECT genre, day - DATE '2026-01-01' AS day_no, avg(popularity) AS level
    FROM recent_mentions
    WHERE popularity IS NOT NULL
    GROUP BY ALL
)
GROUP BY genre
HAVING count(*) >= 2

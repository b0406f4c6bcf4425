SELECT audience_score, count(*) AS record_count,
    count(*) FILTER (vote_average IS NULL) AS unrated_count,
    count(*) FILTER (vote_count >= 100) AS trusted_count,
    max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (ORDER BY audience_score) AS share FROM incoming)
GROUP BY audience_score

SELECT stamp::DATE AS ingestion_date, count(*) AS record_count, count(*) - count(id) AS no_id,
    count(*) - count(title) AS no_title, count(*) - count(popularity) AS no_popularity,
    count(*) FILTER (coalesce(vote_count, 0) < 100) AS few_votes,
    count(*) FILTER (passes) AS "passing",
    count(*) FILTER (id IS NULL OR title IS NULL OR popularity IS NULL) > 0.02 * count(*) AS alert
FROM incoming
GROUP BY ingestion_date

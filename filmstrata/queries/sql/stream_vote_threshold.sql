WITH votes AS (
    SELECT *, min(stamp) FILTER (vote_count >= 100) OVER (PARTITION BY id) AS qualified_at
    FROM incoming
    WHERE id IS NOT NULL AND vote_count IS NOT NULL AND stamp IS NOT NULL
)
SELECT id, min(stamp) AS first_seen, qualified_at,
    max(vote_count) FILTER (stamp = qualified_at) AS votes_at_qualification
FROM votes
GROUP BY id, qualified_at
HAVING bool_or(vote_count < 100 AND stamp < qualified_at)

WITH listed AS (
    SELECT * FROM trusted
    QUALIFY row_number() OVER (PARTITION BY week, id ORDER BY ingestion_timestamp DESC) = 1
),
shares AS (
    SELECT week, genre, count(*) AS movie_count, count(*) / max(total) AS share
    FROM (
        SELECT week, total, unnest(list_distinct(pieces)) AS genre
        FROM (SELECT *, count(*) OVER (PARTITION BY week) AS total FROM listed)
    )
    GROUP BY week, genre
)
SELECT this.week AS week_start, this.genre, this.movie_count, this.share,
    rank() OVER (PARTITION BY this.week ORDER BY this.movie_count DESC) AS week_rank,
    earlier.share AS previous_share
FROM shares AS this
LEFT JOIN shares AS earlier ON earlier.genre = this.genre AND earlier.week = this.week - 7

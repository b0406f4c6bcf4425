"""Gold tables: movie ranking, genre performance, overexposed movies and genre trend.

`recent_snapshots` is the rolling window of Silver, and `movies` holds each movie's latest row in it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    max_by,
    min_by,
    posexplode,
    struct,
)

from filmstrata import schemas
from filmstrata.functions.columns import alias_columns, clamped_mean
from filmstrata.functions.genres import genre_mentions
from filmstrata.functions.scores import (
    is_overexposed,
    recommendation_score,
    round_to_cents,
    weighted_score,
)
from filmstrata.functions.times import to_utc_date
from filmstrata.rules import SCORE_WEIGHTS, ScoreWeights

MIN_TREND_DAYS = 2


def build_movie_ranking(
    movies: DataFrame, weights: ScoreWeights = SCORE_WEIGHTS
) -> DataFrame:
    """Return every movie with the recommendation score used to prioritize promotion."""
    score = recommendation_score(weights).alias("score_recomendacion")
    return movies.select(*schemas.RANKED_MOVIE.names, score)


def build_genre_performance(
    movies: DataFrame, weights: ScoreWeights = SCORE_WEIGHTS
) -> DataFrame:
    """Round the output of `compute_genre_metrics` and apply the dashboard's column names."""
    return compute_genre_metrics(movies, weights=weights).select(
        "genre",
        "total_peliculas",
        *alias_columns(
            popularidad_promedio=round_to_cents("mean_popularity"),
            popularidad_maxima=round_to_cents("max_popularity"),
            calificacion_promedio=round_to_cents("mean_rating"),
            votos_promedio=round_to_cents("mean_votes"),
            score_desempeno=round_to_cents("score"),
        ),
    )


def compute_genre_metrics(
    movies: DataFrame, *group_columns: str, weights: ScoreWeights = SCORE_WEIGHTS
) -> DataFrame:
    """Compute the movie count, unrounded means and score by genre and any `group_columns`.

    A movie that lists a genre twice contributes twice to the means but only once to the count.
    Counting only the first occurrence avoids shuffling all ids for a distinct count.
    """
    exploded = movies.withColumn("_mentions", genre_mentions()).select(
        "*", posexplode("_mentions").alias("_place", "genre")
    )
    is_first_occurrence = array_position("_mentions", col("genre")) == col("_place") + 1
    metrics = exploded.groupBy(*group_columns, "genre").agg(
        *alias_columns(
            total_peliculas=count_if(is_first_occurrence),
            mean_popularity=avg("popularity"),
            max_popularity=F.max("popularity"),
            mean_rating=avg("vote_average"),
            mean_votes=avg("vote_count"),
        )
    )
    score = weighted_score(
        col("mean_popularity"), col("mean_rating"), col("mean_votes") / 100, weights
    )
    return metrics.withColumn("score", score)


def overexposed_movies(movies: DataFrame) -> DataFrame:
    """Return movies with above-average popularity and a below-average rating."""
    flagged = with_catalog_means(movies).filter(is_overexposed())
    return flagged.select(*schemas.OVEREXPOSED_MOVIES.names)


def compute_catalog_means(movies: DataFrame) -> DataFrame:
    """Return one row with `mean_popularity` and `mean_rating`, the overexposure thresholds."""
    return movies.agg(
        *alias_columns(
            mean_popularity=clamped_mean("popularity"),
            mean_rating=clamped_mean("vote_average"),
        )
    )


def with_catalog_means(movies: DataFrame) -> DataFrame:
    """Add the `compute_catalog_means` columns using a scalar subquery. Scans `movies` twice."""
    means = compute_catalog_means(movies).select(struct("*")).scalar()
    return movies.withColumn("_means", means).select(*movies.columns, "_means.*")


def build_genre_trend(recent_snapshots: DataFrame) -> DataFrame:
    """Compute each genre's popularity change using all snapshots, not only the latest."""
    return compute_trend_from_daily_means(compute_genre_daily_means(recent_snapshots))


def compute_trend_from_daily_means(daily_means: DataFrame) -> DataFrame:
    """Return each genre's first- and last-day popularity and the change between rounded values."""
    first = round_to_cents("first_mean")
    last = round_to_cents("last_mean")
    return (
        get_genre_endpoints(daily_means)
        .filter(col("days_observed") >= MIN_TREND_DAYS)
        .select(
            "genre",
            *alias_columns(
                popularidad_inicial=first,
                popularidad_reciente=last,
                cambio_popularidad=round_to_cents(last - first),
                dias_observados="days_observed",
            ),
        )
    )


def get_genre_endpoints(daily_means: DataFrame) -> DataFrame:
    """Return each genre's mean popularity on its first and last observed days, even if null."""
    return daily_means.groupBy("genre").agg(
        *alias_columns(
            first_mean=min_by("mean_popularity", "ingestion_date"),
            last_mean=max_by("mean_popularity", "ingestion_date"),
            days_observed=count("*"),
        )
    )


def compute_genre_daily_means(snapshots: DataFrame) -> DataFrame:
    """Compute `mean_popularity` by `genre` and `ingestion_date`."""
    grouped = explode_snapshot_genres(snapshots).groupBy("genre", "ingestion_date")
    return grouped.agg(clamped_mean("popularity").alias("mean_popularity"))


def explode_snapshot_genres(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot into one row per `genre` occurrence.

    `ingestion_date` is recomputed from the timestamp because some loads used a local time zone.
    """
    dated = snapshots.withColumn("ingestion_date", to_utc_date())
    return dated.withColumn("genre", explode(genre_mentions()))

"""Queries for deciding which movies to promote, deprioritize or acquire."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from filmstrata.jobs.history_tables import previous_refresh
from filmstrata.plans import promotion
from filmstrata.plans.duplicates import deduplicate_ranking, cluster_duplicate_movies
from filmstrata.plans.gold import build_movie_ranking
from filmstrata.plans.snapshots import get_window_start
from filmstrata.queries import inputs
from filmstrata.queries.inputs import AS_OF


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top ten movies per genre for themed campaigns."""
    return promotion.get_top_movies_per_genre(
        inputs.read_current_movies(spark, data_dir, as_of)
    )


def promotion_shortlist(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return movies in growing genres, excluding overexposed titles."""
    return promotion.build_shortlist(
        inputs.read_recent_snapshots(spark, data_dir, as_of)
    )


def distinct_film_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ranking after deduplicating movies listed under multiple IDs."""
    ranking = build_movie_ranking(inputs.read_current_movies(spark, data_dir, as_of))
    return deduplicate_ranking(
        ranking, cluster_duplicate_movies(inputs.read_all_movies(spark, data_dir))
    )


def ranking_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each movie's rank change since the previous scheduled refresh."""
    previous_as_of = previous_refresh(as_of)
    silver = inputs.silver(spark, data_dir, get_window_start(previous_as_of).date())
    return promotion.compute_rank_changes(silver, previous_as_of, as_of)


def overexposed_within_genre(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find movies with high popularity and low ratings relative to their genre."""
    return promotion.find_overexposed_within_genre(
        inputs.read_current_movies(spark, data_dir, as_of)
    )


def exposure_quadrants_by_genre(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize each genre by quadrant: overexposed titles, hits, hidden gems and weak titles."""
    return promotion.summarize_exposure_quadrants(
        inputs.read_current_movies(spark, data_dir, as_of)
    )


def release_age_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare popularity and ratings across upcoming, new and old movies."""
    return promotion.summarize_by_release_age(
        inputs.read_current_movies(spark, data_dir, as_of)
    )

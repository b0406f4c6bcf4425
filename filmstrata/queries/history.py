"""Movie-level and listing-level queries over the Silver snapshot history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from filmstrata.jobs.history_tables import add_daily_sketches, rebuild_attribute_history
from filmstrata.plans import estimates, history, listing
from filmstrata.plans.duplicates import cluster_duplicate_movies
from filmstrata.queries import inputs
from filmstrata.queries.inputs import AS_OF
from filmstrata.sources.lake import Lake


def movie_popularity_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each movie's change in popularity and vote count over the rolling window."""
    return history.compute_movie_trends(
        inputs.read_recent_snapshots(spark, data_dir, as_of)
    )


def popularity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots whose popularity exceeds three times the movie's prior-week mean."""
    return history.detect_popularity_spikes(inputs.silver(spark, data_dir))


def vote_count_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots where the vote count decreased, suggesting an upstream purge or error."""
    return history.detect_vote_drops(inputs.silver(spark, data_dir))


def movie_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validity intervals of each movie's title and genres (SCD Type 2)."""
    path = Lake.scratch(spark).table_path("attribute_history")
    return rebuild_attribute_history(inputs.silver(spark, data_dir), path)


def change_since_last_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Bronze record with the movie's latest preceding Silver snapshot."""
    records = inputs.records(spark, data_dir)
    silver = inputs.silver(spark, data_dir)
    return history.compare_to_previous_snapshot(records, silver)


def duplicate_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IDs that refer to the same movie so rankings can be deduplicated."""
    return cluster_duplicate_movies(inputs.read_all_movies(spark, data_dir))


def listing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's streaks of consecutive appearances in the listing."""
    return listing.compute_streaks(inputs.silver(spark, data_dir))


def listing_churn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listing's new, retained, returning and churned movies per day."""
    return listing.compute_daily_churn(inputs.silver(spark, data_dir))


def listing_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing retention for movie cohorts defined by week of first appearance."""
    return listing.compute_retention_cohorts(inputs.silver(spark, data_dir))


def approx_most_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent movies (heavy hitters) in Silver, with approximate row counts."""
    return estimates.find_frequent_movies(inputs.silver(spark, data_dir))


def approx_rolling_catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct movies per rolling window."""
    path = Lake.scratch(spark).table_path("daily_sketches")
    return estimates.estimate_rolling_catalog_size(
        add_daily_sketches(inputs.silver(spark, data_dir), path)
    )

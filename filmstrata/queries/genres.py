"""Genre trend, co-occurrence and comparison queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from filmstrata.jobs.genre_totals import GenreTotals
from filmstrata.jobs.history_tables import (
    backfill_genre_performance,
    scheduled_refreshes,
)
from filmstrata.models.genre_statistics import (
    estimate_rating_effects,
    compute_robust_baselines,
)
from filmstrata.plans import estimates, genres
from filmstrata.plans.snapshots import filter_trusted_snapshots
from filmstrata.queries import inputs
from filmstrata.queries.inputs import AS_OF
from filmstrata.sources.lake import Lake

BACKFILL_FROM = date(2026, 4, 3)


def genre_daily_popularity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute daily genre popularity and its seven-day moving average for the trend chart."""
    return genres.compute_daily_popularity(
        inputs.read_recent_snapshots(spark, data_dir, as_of)
    )


def genre_momentum(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit a linear popularity trend per genre over all days in the rolling window."""
    return genres.fit_popularity_trend(
        inputs.read_recent_snapshots(spark, data_dir, as_of)
    )


def genre_popularity_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed daily popularity and growth per genre, with a one-week forecast."""
    return genres.smooth_popularity(
        filter_trusted_snapshots(inputs.silver(spark, data_dir))
    )


def genre_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's weekly share of listed movies."""
    return genres.compute_weekly_share(
        filter_trusted_snapshots(inputs.silver(spark, data_dir))
    )


def genre_pair_performance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute movie performance metrics for each pair of co-occurring genres."""
    return genres.compute_pair_performance(
        inputs.read_current_movies(spark, data_dir, as_of)
    )


def genre_rating_effects(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate each genre's effect on ratings, controlling for co-occurring genres."""
    return estimate_rating_effects(inputs.read_current_movies(spark, data_dir, as_of))


def robust_genre_baseline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute baseline popularity per genre, excluding outliers."""
    return compute_robust_baselines(inputs.read_current_movies(spark, data_dir, as_of))


def genre_daily_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize daily genre totals from Silver, then merge in new Bronze files."""
    totals = GenreTotals(spark, Lake.scratch(spark).table_path("genre_totals"))
    totals.start_from(inputs.silver(spark, data_dir))
    totals.merge(inputs.records(spark, data_dir), inputs.genre_names(spark, data_dir))
    return totals.read()


def genre_performance_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    first_day: date = BACKFILL_FROM,
) -> DataFrame:
    """Backfill genre performance as of each scheduled refresh since `first_day`."""
    refresh_times = scheduled_refreshes(first_day, as_of.date())
    path = Lake.scratch(spark).table_path("genre_performance_history")
    return backfill_genre_performance(
        inputs.silver(spark, data_dir), refresh_times, path
    )


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of listed movies per genre and week."""
    return estimates.estimate_weekly_reach(
        filter_trusted_snapshots(inputs.silver(spark, data_dir))
    )


def approx_genre_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the median and upper quantiles of popularity per genre."""
    return estimates.estimate_popularity_quantiles(
        inputs.read_recent_snapshots(spark, data_dir, as_of)
    )

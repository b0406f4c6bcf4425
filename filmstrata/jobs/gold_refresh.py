"""Rebuild the Gold tables from Silver."""

from datetime import datetime

from pyspark.sql import DataFrame

from filmstrata import schemas
from filmstrata.functions.times import utc_now
from filmstrata.plans import gold as gold_plans
from filmstrata.plans.snapshots import (
    get_latest_snapshots,
    filter_recent_snapshots,
    get_window_start,
)
from filmstrata.sources import gold_tables
from filmstrata.sources.gold_tables import GoldTables
from filmstrata.sources.silver_table import PartitionRangeSize, SilverTable
from filmstrata.workspace import materialize_concurrently

# Movie columns published in Gold, plus `source_file` to break ties between equal timestamps.
MOVIE_COLUMNS = (*schemas.RANKED_MOVIE.names, "source_file")


def read_window(silver: SilverTable, as_of: datetime) -> DataFrame:
    """Read the trusted rows in the rolling window, pruning partitions that cannot contain any."""
    silver.require_folder()
    return filter_recent_snapshots(
        silver.read_since(get_window_start(as_of).date()), as_of
    )


def refresh_gold(
    silver: SilverTable, gold: GoldTables, as_of: datetime | None = None
) -> None:
    """Overwrite all four Gold tables with their state at `as_of` (default: now).

    Silver is read and aggregated before any table is overwritten, so a failure at that stage
    leaves the existing Gold tables intact.
    """
    as_of = as_of or utc_now()
    version = silver.version()
    extent = silver.extent_since(get_window_start(as_of).date())
    recent = read_window(silver, as_of)
    latest = get_latest_snapshots(recent.select(*MOVIE_COLUMNS))
    movies, trend = materialize_concurrently(
        latest, gold_plans.build_genre_trend(recent)
    )
    publish_gold(gold, movies, trend, version, extent)


def publish_gold(
    gold: GoldTables,
    movies: DataFrame,
    trend: DataFrame,
    version: str | None,
    extent: PartitionRangeSize | None = None,
) -> None:
    """Publish `trend` and the three tables built from `movies`, and record the Silver `version`."""
    gold.record_silver_version(None)
    gold.publish(
        {
            gold_tables.MOVIE_RANKING: gold_plans.build_movie_ranking(movies),
            gold_tables.GENRE_PERFORMANCE: gold_plans.build_genre_performance(movies),
            gold_tables.OVEREXPOSED_MOVIES: gold_plans.overexposed_movies(movies),
            gold_tables.GENRE_TREND: trend,
        }
    )
    gold.catalog.drop(gold_tables.LEGACY_TABLE)
    gold.record_silver_version(version, extent)


def refresh_if_stale(
    silver: SilverTable, gold: GoldTables, as_of: datetime | None = None
) -> bool:
    """Refresh Gold if Silver changed since the last completed refresh. Return True if refreshed.

    This also recovers from a refresh that failed after a successful load, and picks up files that
    external tools added to the date partitions read by `refresh_gold`. A Silver table written only
    by external tools has no version, so Gold is always considered stale unless Silver is empty.
    """
    if stale := _is_stale(silver, gold):
        refresh_gold(silver, gold, as_of)
    return stale


def _is_stale(silver: SilverTable, gold: GoldTables) -> bool:
    version = silver.version()
    if not version:
        return not silver.read().isEmpty()
    if version != gold.silver_version():
        return True
    recorded_extent = gold.silver_extent()
    return recorded_extent is not None and recorded_extent != silver.extent_since(
        recorded_extent.first_day
    )

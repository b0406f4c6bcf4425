"""Input readers for the built-in queries. `data_dir` is a dataset directory or a lake root."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from filmstrata.jobs.gold_refresh import refresh_gold
from filmstrata.plans.bronze import (
    find_failed_files,
    parse_records_excluding_failed_files,
)
from filmstrata.plans.snapshots import (
    get_latest_snapshots,
    filter_recent_snapshots,
    get_window_start,
)
from filmstrata.rules import STANDARD_GENRES
from filmstrata.schemas import SILVER
from filmstrata.sources.dataset import (
    has_table,
    read_genre_names,
    read_table,
    table_path,
)
from filmstrata.sources.lake import Lake
from filmstrata.sources.silver_table import SilverTable

# Default refresh timestamp (UTC) for queries.
AS_OF = datetime(2026, 6, 1, 15, 0)


def genre_names(spark: SparkSession, data_dir: str) -> Mapping[int, str]:
    """Read the genre ID-to-name mapping, falling back to the standard genres if it is missing."""
    if has_table(spark, data_dir, "genre_map"):
        return read_genre_names(spark, table_path(data_dir, "genre_map"))
    return STANDARD_GENRES


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of all Bronze files."""
    if has_table(spark, data_dir, "bronze_lines"):
        return read_table(spark, data_dir, "bronze_lines")
    return Lake(spark, data_dir).bronze.lines()


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed Bronze records, excluding files that fail to parse."""
    if has_table(spark, data_dir, "bronze_records"):
        return read_table(spark, data_dir, "bronze_records")
    raw_lines = lines(spark, data_dir)
    return parse_records_excluding_failed_files(raw_lines, find_failed_files(raw_lines))


def get_silver_table(spark: SparkSession, data_dir: str) -> SilverTable:
    """Return the source Silver table, which queries treat as read-only."""
    if has_table(spark, data_dir, "silver_movies"):
        return SilverTable(spark, table_path(data_dir, "silver_movies"))
    table = Lake(spark, data_dir).silver
    table.require_folder()
    return table


def silver(spark: SparkSession, data_dir: str, since: date | None = None) -> DataFrame:
    """Read the Silver history. For a lake, prune partitions before `since` if it is given."""
    if has_table(spark, data_dir, "silver_movies"):
        return read_table(spark, data_dir, "silver_movies")
    table = get_silver_table(spark, data_dir)
    return (table.read_since(since) if since else table.read()).select(*SILVER.names)


def read_recent_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Read the trusted snapshots in the rolling window."""
    return filter_recent_snapshots(
        silver(spark, data_dir, get_window_start(as_of).date()), as_of
    )


def read_current_movies(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Read each movie's latest trusted snapshot in the rolling window."""
    return get_latest_snapshots(read_recent_snapshots(spark, data_dir, as_of))


def read_all_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each movie's latest snapshot, regardless of age or vote count."""
    return get_latest_snapshots(silver(spark, data_dir))


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake seeded with a copy of the source Silver table."""
    lake = Lake.scratch(spark)
    lake.silver.start_from(silver(spark, data_dir))
    return lake


def create_lake_with_gold(spark: SparkSession, data_dir: str, as_of: datetime) -> Lake:
    """Create a scratch lake with Gold tables built directly from the source Silver table."""
    lake = Lake.scratch(spark)
    refresh_gold(get_silver_table(spark, data_dir), lake.gold, as_of)
    return lake

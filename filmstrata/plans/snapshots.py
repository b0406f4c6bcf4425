"""Base views of the Silver history shared by all analyses."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    lead,
    when,
)

from filmstrata.functions.gates import has_enough_votes, has_ingestion_timestamp
from filmstrata.functions.times import epoch_micros, to_naive_utc, timestamp_literal
from filmstrata.operators.keyed import first_per_key, latest_per_key
from filmstrata.rules import MIN_VOTES, WINDOW_DAYS


def get_window_start(as_of: datetime, days: int = WINDOW_DAYS) -> datetime:
    """Return the earliest UTC timestamp included in a refresh at `as_of`."""
    return to_naive_utc(as_of) - timedelta(days=days)


def filter_trusted_snapshots(
    silver: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return rows that have an ingestion timestamp and enough votes, regardless of age."""
    return silver.filter(has_enough_votes(min_votes) & has_ingestion_timestamp())


def filter_recent_snapshots(
    silver: DataFrame,
    as_of: datetime,
    days: int = WINDOW_DAYS,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Return trusted rows in the rolling window (inclusive start, no upper bound)."""
    in_window = col("ingestion_timestamp") >= timestamp_literal(
        get_window_start(as_of, days)
    )
    return filter_trusted_snapshots(silver, min_votes).filter(in_window)


def deduplicate_snapshots(silver: DataFrame, *columns: str) -> DataFrame:
    """Select `id`, the timestamp and `columns` of timestamped rows, dropping replay duplicates."""
    return (
        silver.filter(has_ingestion_timestamp())
        .select("id", "ingestion_timestamp", *columns)
        .distinct()
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest row for each movie by ingestion timestamp.

    If `source_file` is present, it breaks ties between files with the same timestamp: imported
    history (null `source_file`) takes precedence, followed by the first file by name.
    """
    if "source_file" not in snapshots.columns:
        return latest_per_key(snapshots, ["id"], "ingestion_timestamp")
    timestamp_desc = -epoch_micros("ingestion_timestamp")
    return first_per_key(
        snapshots.filter(has_ingestion_timestamp()),
        ["id"],
        [timestamp_desc, "source_file"],
    )


def get_latest_snapshots_with_count(snapshots: DataFrame) -> DataFrame:
    """Return `get_latest_snapshots` with each movie's distinct timestamp count, `snapshot_count`."""
    snapshot_count = count_distinct("ingestion_timestamp").alias("snapshot_count")
    return get_latest_snapshots(snapshots).join(
        snapshots.groupBy("id").agg(snapshot_count), "id"
    )


def get_movies_as_of(silver: DataFrame, refresh_times: Sequence[datetime]) -> DataFrame:
    """Return a point-in-time view of the movies for each refresh, identified by `as_of`.

    The history is scanned once. Only a movie's latest row between two refreshes matters, so rows
    are deduplicated to those before being exploded to every refresh at which they were current.
    """
    sorted_times = sorted(
        {to_naive_utc(refresh_time) for refresh_time in refresh_times}
    )
    cutoffs = [timestamp_literal(refresh_time) for refresh_time in sorted_times]
    timestamp = col("ingestion_timestamp")
    next_refresh = coalesce(*(when(timestamp <= cutoff, cutoff) for cutoff in cutoffs))
    snapshots = filter_recent_snapshots(silver, sorted_times[0]).filter(
        timestamp <= cutoffs[-1]
    )
    latest = latest_per_key(
        snapshots.withColumn("_from", next_refresh),
        ["id", "_from"],
        "ingestion_timestamp",
    )
    as_of = col("as_of")
    valid_until = col("_until")
    return (
        latest.withColumn(
            "_until", lead("_from").over(Window.partitionBy("id").orderBy("_from"))
        )
        .withColumn("as_of", explode(array(*cutoffs)))
        .filter(as_of.between(col("_from"), timestamp + timedelta(days=WINDOW_DAYS)))
        .filter(valid_until.isNull() | (as_of < valid_until))
        .drop("_from", "_until")
    )

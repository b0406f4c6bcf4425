"""History tables: backfilled refreshes, movie attribute changes, and daily HLL sketches."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_union_agg, translate, year

from filmstrata.functions.times import format_iso_timestamp, to_naive_utc
from filmstrata.plans.estimates import build_daily_sketches
from filmstrata.plans.gold import compute_genre_metrics
from filmstrata.plans.history import build_attribute_history
from filmstrata.plans.snapshots import get_movies_as_of, filter_trusted_snapshots
from filmstrata.rules import REFRESH_UTC_HOUR, SCHEDULE_WEEKDAYS
from filmstrata.sources.parquet import overwrite_table
from filmstrata.sources.table import Table
from filmstrata.workspace import materialize


def scheduled_refreshes(start_date: date, end_date: date) -> list[datetime]:
    """Return the scheduled Gold refresh times from `start_date` to `end_date`, inclusive."""
    days = (
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    )
    scheduled_days = (day for day in days if day.weekday() in SCHEDULE_WEEKDAYS)
    return [datetime.combine(day, time(REFRESH_UTC_HOUR)) for day in scheduled_days]


def previous_refresh(as_of: datetime) -> datetime:
    """Return the last scheduled refresh time strictly before `as_of`."""
    as_of = to_naive_utc(as_of)
    recent_refreshes = scheduled_refreshes(
        as_of.date() - timedelta(days=7), as_of.date()
    )
    return max(ts for ts in recent_refreshes if ts < as_of)


def backfill_genre_performance(
    silver_df: DataFrame, refresh_times: Sequence[datetime], path: str
) -> DataFrame:
    """Backfill genre performance as of each of `refresh_times` and return the full table.

    The table is partitioned by refresh time, and only the requested partitions are overwritten.
    """
    if not refresh_times:
        raise ValueError("there is no refresh to compute")
    metrics = compute_genre_metrics(
        get_movies_as_of(silver_df, refresh_times), "as_of"
    ).select(
        "as_of", "genre", "total_peliculas", "mean_popularity", "mean_rating", "score"
    )
    table = Table(
        silver_df.sparkSession, path, metrics.schema, partition_by=["refresh"]
    )
    partitions = [f"refresh={to_naive_utc(ts):%Y%m%dT%H%M%S%f}" for ts in refresh_times]
    table.replace(
        partitions,
        metrics.withColumn(
            "refresh", translate(format_iso_timestamp("as_of"), "-:.", "")
        ),
    )
    return table.read().drop("refresh")


def rebuild_attribute_history(silver_df: DataFrame, path: str) -> DataFrame:
    """Overwrite and return the table of validity periods for each movie's title and genres."""
    return overwrite_table(build_attribute_history(silver_df), path)


def add_daily_sketches(silver_df: DataFrame, path: str) -> DataFrame:
    """Merge Silver rows into the daily HLL sketches and return all stored sketches.

    Sketches ignore duplicate IDs, so this operation is idempotent.
    """
    sketches = build_daily_sketches(filter_trusted_snapshots(silver_df))
    table = Table(silver_df.sparkSession, path, sketches.schema, partition_by=["year"])
    table.recover()
    new_sketches = materialize(
        sketches.withColumn("year", year("ingestion_date").cast("string"))
    )
    partitions = table.partitions_of(new_sketches)
    existing = table.read().filter(table.is_in(partitions))
    by_day = existing.unionByName(new_sketches).groupBy("ingestion_date", "year")
    table.replace(partitions, by_day.agg(hll_union_agg("sketch").alias("sketch")))
    return table.read().drop("year")

"""Incremental Gold refresh after each micro-batch, without rescanning the whole window."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour

from filmstrata.functions.columns import (
    clamp,
    partial_mean_aggs,
    merge_partial_means,
    alias_columns,
)
from filmstrata.functions.times import timestamp_literal, utc_now
from filmstrata.jobs.gold_refresh import MOVIE_COLUMNS, publish_gold, read_window
from filmstrata.plans.gold import (
    explode_snapshot_genres,
    compute_trend_from_daily_means,
)
from filmstrata.plans.snapshots import (
    get_latest_snapshots,
    filter_recent_snapshots,
    get_window_start,
)
from filmstrata.sources.lake import Lake
from filmstrata.workspace import materialize_concurrently

_GENRE_HOUR_KEYS = ("genre", "ingestion_date", "hour")


class _WindowState(NamedTuple):
    """Gold's inputs for one Silver `version`: latest snapshots and hourly genre aggregates."""

    version: str | None
    movies: DataFrame
    genre_hours: DataFrame


class LiveGold:
    """Incrementally refreshes a lake's Gold tables from window state kept between micro-batches.

    Silver is read only on the first refresh and after any change other than the stream's own
    appends. Without `as_of`, the window advances on the hour.
    """

    def __init__(self, lake: Lake, as_of: datetime | None = None):
        self._silver, self._gold = lake.silver, lake.gold
        self._as_of = as_of
        self._window: _WindowState | None = None

    def refresh_after(self, load_fn: Callable[[], DataFrame | None]) -> None:
        """Run `load_fn`, then refresh Gold if it is behind Silver.

        `load_fn` returns the rows it appended, or None if it also deleted rows.
        """
        self._silver.recover()
        is_in_sync = (
            self._window is not None and self._window.version == self._silver.version()
        )
        appended_df = load_fn()
        version = self._silver.version()
        if version == self._gold.silver_version():
            return

        as_of = self._as_of or utc_now().replace(minute=0, second=0, microsecond=0)
        if is_in_sync and appended_df is not None:
            movies_df, hourly_df = _advance_window(
                self._window, filter_recent_snapshots(appended_df, as_of), as_of
            )
        else:
            recent_df = read_window(self._silver, as_of)
            movies_df = recent_df.select(*MOVIE_COLUMNS)
            hourly_df = _aggregate_by_genre_hour(recent_df)
        movies_df, hourly_df = materialize_concurrently(
            get_latest_snapshots(movies_df), hourly_df
        )
        publish_gold(
            self._gold,
            movies_df,
            compute_trend_from_daily_means(_compute_daily_means(hourly_df)),
            version,
        )
        self._window = _WindowState(version, movies_df, hourly_df)


def _advance_window(
    state: _WindowState, new_df: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Evict state that is outside the window at `as_of`, and merge in `new_df`."""
    movies_df = filter_recent_snapshots(state.movies, as_of).unionByName(
        new_df.select(*MOVIE_COLUMNS)
    )
    hourly_df = (
        state.genre_hours.filter(
            col("last_stamp") >= timestamp_literal(get_window_start(as_of))
        )
        .unionByName(_aggregate_by_genre_hour(new_df))
        .groupBy(*_GENRE_HOUR_KEYS)
        .agg(
            *alias_columns(
                popularity_sum=F.sum("popularity_sum"),
                popularity_count=F.sum("popularity_count"),
                lowest=F.min("lowest"),
                highest=F.max("highest"),
                last_stamp=F.max("last_stamp"),
            )
        )
    )
    return movies_df, hourly_df


def _aggregate_by_genre_hour(snapshots: DataFrame) -> DataFrame:
    exploded_df = explode_snapshot_genres(
        snapshots.withColumn("hour", hour("ingestion_timestamp"))
    )
    return exploded_df.groupBy(*_GENRE_HOUR_KEYS).agg(
        *partial_mean_aggs("popularity"),
        *alias_columns(
            lowest=F.min("popularity"),
            highest=F.max("popularity"),
            last_stamp=F.max("ingestion_timestamp"),
        ),
    )


def _compute_daily_means(hourly_df: DataFrame) -> DataFrame:
    mean = clamp(merge_partial_means("popularity"), F.min("lowest"), F.max("highest"))
    return hourly_df.groupBy("genre", "ingestion_date").agg(
        mean.alias("mean_popularity")
    )

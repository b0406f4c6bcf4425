"""Entry points for the streaming jobs. Each stores its checkpoint and output table in the lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from filmstrata import schemas
from filmstrata.commands import inputs
from filmstrata.functions.times import utc_now
from filmstrata.jobs.gold_refresh import read_window
from filmstrata.plans.snapshots import get_latest_snapshots
from filmstrata.rules import LISTING_PREFIX
from filmstrata.sources.lake import Lake
from filmstrata.sources.parquet import stream_files
from filmstrata.sources.silver_table import SilverTable
from filmstrata.streaming import live_tables, loads, monitors
from filmstrata.streaming.alerts import alert_on_overexposure
from filmstrata.streaming.pages import land_complete_runs
from filmstrata.streaming.runner import StreamRunner, get_stream_sink


def follow_pages(
    spark: SparkSession,
    pages: str,
    lake: str,
    every: str | None = None,
    prefix: str = LISTING_PREFIX,
) -> DataFrame:
    """Stream API responses from a folder and write each run to Bronze once all its pages arrive."""
    data_lake = Lake(spark, lake, prefix=prefix)
    responses_df = stream_files(spark, pages, schemas.API_PAGES)
    return land_complete_runs(
        responses_df,
        data_lake.bronze,
        *get_stream_sink(data_lake, "waiting_pages", every)
    )


def follow_notices(
    spark: SparkSession,
    notices: str,
    lake: str,
    every: str | None = None,
    genre_map: str | None = None,
    prefix: str = LISTING_PREFIX,
    bucket: str | None = None,
) -> DataFrame:
    """Load each Bronze file when its creation notification arrives and request a Gold refresh."""
    data_lake = Lake(spark, lake, prefix=prefix)
    events_df = stream_files(spark, notices, schemas.FILE_EVENTS)
    runner = StreamRunner(data_lake.checkpoint_path("arrivals"), every)
    genre_names = inputs.load_genre_names(spark, genre_map)
    return loads.load_files_from_events(
        events_df, data_lake.bronze, data_lake, runner, genre_names, bucket
    )


def follow_requests(
    spark: SparkSession,
    lake: str,
    every: str | None = None,
    as_of: datetime | None = None,
    database: str | None = None,
) -> None:
    """Refresh Gold in response to refresh requests from load jobs."""
    data_lake = Lake(spark, lake, database)
    runner = StreamRunner(data_lake.checkpoint_path("refresh_requests"), every)
    loads.process_refresh_requests(data_lake, runner, as_of)


def follow_bronze(
    spark: SparkSession,
    lake: str,
    every: str | None = None,
    as_of: datetime | None = None,
    genre_map: str | None = None,
    database: str | None = None,
    prefix: str = LISTING_PREFIX,
) -> None:
    """Load new Bronze files as they appear and refresh Gold, without relying on notifications."""
    data_lake = Lake(spark, lake, database, prefix)
    runner = StreamRunner(data_lake.checkpoint_path("bronze"), every)
    loads.ingest_bronze_folder(
        data_lake, runner, as_of, inputs.load_genre_names(spark, genre_map)
    )


def track_movies(
    spark: SparkSession,
    lake: str,
    snapshots: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest metrics for each movie as snapshots arrive."""
    data_lake = Lake(spark, lake)
    snapshots_df = stream_files(
        spark, snapshots or data_lake.silver.path, schemas.SILVER
    )
    return live_tables.track_latest_movies(
        snapshots_df, *get_stream_sink(data_lake, "latest_movies", every)
    )


def track_genres(
    spark: SparkSession,
    lake: str,
    snapshots: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain per-genre metrics over 30-day windows as snapshots arrive."""
    data_lake = Lake(spark, lake)
    table = SilverTable(spark, snapshots or data_lake.silver.path)
    sink = get_stream_sink(data_lake, "genre_windows", every)
    if (
        inputs.is_default_folder(data_lake, snapshots, data_lake.silver.path)
        or table.partitions()
    ):
        return live_tables.track_table_genre_windows(table, *sink)
    return live_tables.track_genre_windows(
        stream_files(spark, snapshots, schemas.SILVER), *sink
    )


def track_votes(
    spark: SparkSession,
    lake: str,
    records: str | None = None,
    every: str | None = None,
    prefix: str = LISTING_PREFIX,
) -> DataFrame:
    """Track when each movie first reached the minimum vote threshold."""
    data_lake = Lake(spark, lake, prefix=prefix)
    records_df = inputs.read_record_stream(data_lake, records)
    return live_tables.track_vote_thresholds(
        records_df, *get_stream_sink(data_lake, "vote_thresholds", every)
    )


def watch_quality(
    spark: SparkSession,
    lake: str,
    records: str | None = None,
    every: str | None = None,
    prefix: str = LISTING_PREFIX,
) -> DataFrame:
    """Count missing values per day in incoming records and alert when there are too many."""
    data_lake = Lake(spark, lake, prefix=prefix)
    records_df = inputs.read_record_stream(data_lake, records)
    return monitors.monitor_record_quality(
        records_df, *get_stream_sink(data_lake, "record_quality", every)
    )


def watch_bursts(
    spark: SparkSession,
    notices: str,
    lake: str,
    every: str | None = None,
    prefix: str = LISTING_PREFIX,
) -> DataFrame:
    """Group creation notifications into bursts that each need only one refresh."""
    events_df = stream_files(spark, notices, schemas.FILE_EVENTS)
    sink = get_stream_sink(Lake(spark, lake), "notice_bursts", every)
    return monitors.track_notification_bursts(events_df, *sink, prefix=prefix)


def watch_announcements(
    spark: SparkSession,
    objects: str,
    notices: str,
    lake: str,
    every: str | None = None,
    prefix: str = LISTING_PREFIX,
) -> DataFrame:
    """Report whether each Bronze object's creation notification was on time, late or missing."""
    objects_df = stream_files(spark, objects, schemas.LAKE_OBJECTS)
    events_df = stream_files(spark, notices, schemas.FILE_EVENTS)
    sink = get_stream_sink(Lake(spark, lake), "announcements", every)
    return monitors.track_notification_status(
        objects_df, events_df, *sink, prefix=prefix
    )


def watch_overexposure(
    spark: SparkSession,
    lake: str,
    records: str | None = None,
    every: str | None = None,
    as_of: datetime | None = None,
    prefix: str = LISTING_PREFIX,
) -> DataFrame:
    """Flag incoming records that are overexposed relative to the lake's current movies."""
    data_lake = Lake(spark, lake, prefix=prefix)
    records_df = inputs.read_record_stream(data_lake, records)
    movies_df = get_latest_snapshots(read_window(data_lake.silver, as_of or utc_now()))
    return alert_on_overexposure(
        records_df, movies_df, *get_stream_sink(data_lake, "overexposure", every)
    )

"""Streaming queries that process all available data in a dataset and then stop."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from filmstrata.jobs.gold_refresh import refresh_if_stale
from filmstrata.queries import inputs
from filmstrata.queries.inputs import AS_OF
from filmstrata.sources.bronze_files import BronzeLines
from filmstrata.sources.dataset import stream_table
from filmstrata.sources.gold_tables import MOVIE_RANKING
from filmstrata.sources.lake import Lake
from filmstrata.streaming import live_tables, loads, monitors
from filmstrata.streaming.alerts import alert_on_overexposure
from filmstrata.streaming.pages import land_complete_runs
from filmstrata.streaming.runner import StreamRunner, get_stream_sink


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each run into Bronze once all its pages arrive, and return record and movie counts."""
    lake = Lake.scratch(spark)
    pages = stream_table(spark, data_dir, "api_pages")
    return land_complete_runs(
        pages, lake.bronze, *get_stream_sink(lake, "waiting_pages")
    )


def silver_load_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each Bronze file when its notification arrives and report the status per object key."""
    lake = Lake.scratch(spark)
    events = stream_table(spark, data_dir, "file_events")
    bronze = BronzeLines(inputs.lines(spark, data_dir))
    runner = StreamRunner(lake.checkpoint_path("arrivals"))
    genre_names = inputs.genre_names(spark, data_dir)
    return loads.load_files_from_events(events, bronze, lake, runner, genre_names)


def stream_bronze_to_gold(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream Bronze records into Silver, refresh Gold and return the final ranking."""
    lake = inputs.create_lake_with_silver(spark, data_dir)
    records = stream_table(spark, data_dir, "bronze_records")
    runner = StreamRunner(lake.checkpoint_path("records"))
    loads.ingest_bronze_records(
        records, lake, runner, as_of, inputs.genre_names(spark, data_dir)
    )
    refresh_if_stale(lake.silver, lake.gold, as_of)
    return lake.gold.read(MOVIE_RANKING).drop(
        "genres", "release_date", "original_language"
    )


def stream_latest_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of the latest metrics per movie."""
    silver = stream_table(spark, data_dir, "silver_movies")
    return live_tables.track_latest_movies(
        silver, *get_stream_sink(Lake.scratch(spark), "latest_movies")
    )


def stream_genre_rolling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of genre metrics over 30-day sliding windows."""
    silver = stream_table(spark, data_dir, "silver_movies")
    return live_tables.track_genre_windows(
        silver, *get_stream_sink(Lake.scratch(spark), "genre_windows")
    )


def stream_vote_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of when each movie first reached the minimum vote count."""
    records = stream_table(spark, data_dir, "bronze_records")
    return live_tables.track_vote_thresholds(
        records, *get_stream_sink(Lake.scratch(spark), "thresholds")
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of missing values per day, flagging days over the alert threshold."""
    records = stream_table(spark, data_dir, "bronze_records")
    return monitors.monitor_record_quality(
        records, *get_stream_sink(Lake.scratch(spark), "record_quality")
    )


def stream_refresh_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of file notification bursts."""
    events = stream_table(spark, data_dir, "file_events")
    return monitors.track_notification_bursts(
        events, *get_stream_sink(Lake.scratch(spark), "notice_bursts")
    )


def stream_unannounced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of each Bronze file's notification status: on time, late or missing."""
    objects = stream_table(spark, data_dir, "lake_objects")
    events = stream_table(spark, data_dir, "file_events")
    return monitors.track_notification_status(
        objects, events, *get_stream_sink(Lake.scratch(spark), "notices")
    )


def stream_overexposure_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Emit an alert for each incoming record that is overexposed relative to current movies."""
    records = stream_table(spark, data_dir, "bronze_records")
    movies = inputs.read_current_movies(spark, data_dir, as_of)
    return alert_on_overexposure(
        records, movies, *get_stream_sink(Lake.scratch(spark), "overexposure")
    )

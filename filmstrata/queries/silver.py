"""Queries that load, maintain and audit the Silver table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from filmstrata import schemas
from filmstrata.jobs.current_movies import CurrentMovies
from filmstrata.jobs.silver_load import append_new_snapshots, load_files
from filmstrata.jobs.silver_upkeep import compact, reprocess_runs
from filmstrata.plans import audits
from filmstrata.plans.bucket import (
    find_fragmented_partitions,
    summarize_silver_partitions,
)
from filmstrata.plans.snapshots import get_latest_snapshots_with_count
from filmstrata.queries import inputs
from filmstrata.queries.inputs import AS_OF
from filmstrata.sources.bronze_files import BronzeLines
from filmstrata.sources.dataset import read_table
from filmstrata.sources.lake import Lake
from filmstrata.sources.silver_table import SilverTable


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending Bronze files into an empty Silver table and return its rows."""
    return (
        _load_scratch_silver(spark, data_dir)
        .read()
        .select("source_file", *schemas.SILVER.names)
    )


def silver_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending Bronze files and return each file's status from the Silver load log."""
    return (
        _load_scratch_silver(spark, data_dir).read_log().drop("output_path", "revision")
    )


def silver_append_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append Bronze snapshots not already in Silver and return the appended rows."""
    lake = inputs.create_lake_with_silver(spark, data_dir)
    records = inputs.records(spark, data_dir)
    genre_names = inputs.genre_names(spark, data_dir)
    return append_new_snapshots(
        records, lake.silver, lake.table_path("unstamped_records"), genre_names
    )


def silver_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the runs redelivered to Bronze and list the resulting Silver snapshots."""
    silver = inputs.create_lake_with_silver(spark, data_dir).silver
    reprocess_runs(
        inputs.records(spark, data_dir), silver, inputs.genre_names(spark, data_dir)
    )
    return audits.trace_snapshot_origins(silver.read())


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Silver and report the number of replayed duplicates removed per day."""
    silver = inputs.create_lake_with_silver(spark, data_dir).silver
    compact(silver)
    return audits.reconcile_compaction(inputs.silver(spark, data_dir), silver.read())


def current_movies_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Bronze records into the table that holds the latest record per movie."""
    table = CurrentMovies(spark, Lake.scratch(spark).table_path("current_movies"))
    table.start_from(inputs.silver(spark, data_dir))
    return table.merge(inputs.records(spark, data_dir))


def latest_movie_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all columns of each movie's latest trusted snapshot in the rolling window."""
    return get_latest_snapshots_with_count(
        inputs.read_recent_snapshots(spark, data_dir, as_of)
    )


def silver_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return up to `rows` arbitrary rows as a quick check that Silver is readable."""
    return inputs.silver(spark, data_dir).limit(rows)


def silver_partition_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Silver date partitions and unexpected objects from the bucket listing."""
    return summarize_silver_partitions(read_table(spark, data_dir, "lake_objects"))


def silver_compaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions with too many small files, to help choose a compaction start date."""
    return find_fragmented_partitions(read_table(spark, data_dir, "lake_objects"))


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, blank and distinct values per column, and flag columns with too many nulls."""
    return audits.profile_columns(inputs.silver(spark, data_dir))


def silver_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each load rule in the Silver table."""
    genre_names = inputs.genre_names(spark, data_dir)
    return audits.count_rule_violations(inputs.silver(spark, data_dir), genre_names)


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each Bronze file's rows exist in Silver with matching metrics."""
    return audits.reconcile_files(
        inputs.records(spark, data_dir), inputs.silver(spark, data_dir)
    )


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which scheduled Monday and Friday runs are present in or missing from Silver."""
    return audits.check_schedule_coverage(inputs.silver(spark, data_dir))


def _load_scratch_silver(spark: SparkSession, data_dir: str) -> SilverTable:
    silver = Lake.scratch(spark).silver
    bronze = BronzeLines(inputs.lines(spark, data_dir))
    load_files(bronze, silver, inputs.genre_names(spark, data_dir))
    return silver

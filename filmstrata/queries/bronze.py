"""Queries for ingesting API pages into Bronze and inspecting its files, records and file events."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.jobs.bronze_triage import quarantine_files, read_records
from filmstrata.jobs.ingest import ingest_pages
from filmstrata.plans import record_checks
from filmstrata.plans.bronze import detect_schema_drift
from filmstrata.plans.bucket import parse_object_events
from filmstrata.plans.cleaning import find_resent_files, with_parsed_timestamp
from filmstrata.plans.pages import count_daily_faults, summarize_runs
from filmstrata.queries import inputs
from filmstrata.sources.dataset import read_table
from filmstrata.sources.lake import Lake


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each complete run as one date-partitioned NDJSON file and read the records back."""
    bronze = Lake.scratch(spark).bronze
    ingest_pages(read_table(spark, data_dir, "api_pages"), bronze)
    return with_parsed_timestamp(bronze.records())


def bronze_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's status, record count and output folder."""
    return summarize_runs(read_table(spark, data_dir, "api_pages"))


def fetch_failures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeouts, HTTP errors, unparseable bodies and missing pages per day."""
    return count_daily_faults(read_table(spark, data_dir, "api_pages"))


def bronze_read_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from parseable files, allowing blank lines, padding and trailing commas."""
    report_path = Lake.scratch(spark).table_path("read_failures")
    return read_records(inputs.lines(spark, data_dir), report_path)


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed files for repair and return the lines that caused the failures."""
    quarantine_path = Lake.scratch(spark).table_path("quarantine")
    return quarantine_files(inputs.lines(spark, data_dir), quarantine_path)


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types in the source, and any expected keys that are missing."""
    return detect_schema_drift(inputs.lines(spark, data_dir))


def bronze_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files resent under a new name, which would be loaded into Silver twice."""
    return find_resent_files(inputs.lines(spark, data_dir))


def arrival_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded object key in the file events and whether it routes to the Silver load."""
    return parse_object_events(read_table(spark, data_dir, "file_events"))


def genre_names_from_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's genre ids to names."""
    genre_names = inputs.genre_names(spark, data_dir)
    return record_checks.resolve_genre_names(
        inputs.records(spark, data_dir), genre_names
    )


def unmapped_genre_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genre ids that are missing from the genre map."""
    genre_names = inputs.genre_names(spark, data_dir)
    return record_checks.find_unmapped_genres(
        inputs.records(spark, data_dir), genre_names
    )


def lenient_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse release dates and ingestion timestamps to UTC; unparseable values become null."""
    return record_checks.validate_dates(inputs.records(spark, data_dir))


def quality_gate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each record passes the Silver quality gate, or which rule rejects it."""
    return record_checks.evaluate_quality_gate(inputs.records(spark, data_dir))


def audience_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of audience scores (0 to 100) across incoming records."""
    return record_checks.compute_audience_score_distribution(
        inputs.records(spark, data_dir)
    )

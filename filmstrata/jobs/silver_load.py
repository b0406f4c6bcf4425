"""Load Bronze data into Silver.

The three entry points differ in how they detect already loaded data: by file, by movie within a
file, or by snapshot regardless of source file.
"""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    substring_index,
    when,
)

from filmstrata import schemas
from filmstrata.functions.columns import alias_columns
from filmstrata.functions.gates import passes_quality_gate
from filmstrata.functions.object_keys import folder_date, is_listing_file
from filmstrata.functions.times import to_utc_date, parse_stamp, utc_today
from filmstrata.operators.joins import Lookup, filter_new_keys, filter_to_key_range
from filmstrata.plans import cleaning
from filmstrata.plans.snapshots import deduplicate_snapshots
from filmstrata.rules import STANDARD_GENRES
from filmstrata.sources.bronze_files import BronzeSource
from filmstrata.sources.parquet import rebalance_for_write
from filmstrata.sources.silver_table import (
    PARTITION_COLUMNS,
    SilverTable,
    with_load_date_partition,
)
from filmstrata.sources.table import Table
from filmstrata.workspace import materialize, run_concurrently, materialize_to_parquet

log = logging.getLogger(__name__)

_DEDUP_KEY = ["source_file", "id"]


class LoadResult(NamedTuple):
    """The per-file load report and the rows appended to Silver."""

    report: DataFrame
    rows: DataFrame


def load_files(
    bronze: BronzeSource,
    silver: SilverTable,
    genre_names: Mapping[int, str] = STANDARD_GENRES,
    *,
    only: DataFrame | None = None,
    load_day: date | None = None,
) -> LoadResult:
    """Load pending listing files, optionally restricted to those in `only`.

    The report gives each file's `status` (`loaded`, `empty` or `failed`), `records_processed` and
    `output_path`. It is written to the Silver log in the same commit as the rows, so no file is
    loaded twice. A failed or empty file adds no rows and is retried once its size or modification
    time changes.
    """
    load_day = load_day or utc_today()
    silver.recover()
    files, lines = _read_pending_files(bronze, silver, only)
    parsed = materialize_to_parquet(cleaning.parse_and_clean_lines(lines))
    output_path = when(col("status") == "loaded", silver.folder_of(load_day))
    outcomes = cleaning.summarize_file_outcomes(parsed).withColumn(
        "output_path", output_path
    )
    report = materialize(
        outcomes.join(files.filter(isnotnull("revision")), "source_file", "left")
    )

    failed_files = report.filter(col("status") == "failed").select("source_file")
    failed_lookup = Lookup(failed_files, ["source_file"])
    if not failed_lookup.is_empty():
        log.warning("some Bronze files have bad lines; see the log of %s", silver.path)
    valid_records = failed_lookup.join(
        parsed.filter(col("id").isNotNull()), "left_anti", spread_by=["id"]
    )
    rows = cleaning.to_silver(
        cleaning.with_parsed_timestamp(valid_records), genre_names
    )
    if not report.isEmpty():
        silver.append_load(rows, load_day, report)
    return LoadResult(report.select(*schemas.LOAD_REPORT.names), rows)


def load_records(
    records: DataFrame,
    silver: SilverTable,
    genre_names: Mapping[int, str] = STANDARD_GENRES,
    *,
    load_day: date | None = None,
) -> DataFrame | None:
    """Upsert parsed Bronze records, which may cover partial files and arrive out of order.

    Silver keeps the first valid record per movie and file. If that record arrives after a later
    line of the same file, it replaces the existing row. Returns the appended rows, or None if any
    existing rows were replaced.
    """
    load_day = load_day or utc_today()
    silver.recover()
    timestamped = cleaning.with_parsed_timestamp(
        cleaning.filter_and_deduplicate_by_file(records)
    )
    incoming = materialize(cleaning.to_silver(timestamped, genre_names))
    upserts, partitions_to_rewrite = _find_rows_to_upsert(incoming, silver)
    if upserts.isEmpty():
        return upserts

    report = upserts.groupBy("source_file").agg(
        *alias_columns(
            status=lit("loaded"),
            records_processed=count("*"),
            output_path=lit(silver.folder_of(load_day)),
        )
    )
    rows = with_load_date_partition(upserts, load_day)
    if partitions_to_rewrite:
        existing = silver.read().filter(silver.is_in(partitions_to_rewrite))
        # Imported history has a null source file, so all rows of a movie would share a join key.
        is_imported = isnull("source_file")
        unchanged = existing.filter(~is_imported).join(upserts, _DEDUP_KEY, "left_anti")
        rows = rows.unionByName(unchanged).unionByName(existing.filter(is_imported))
    silver.replace_on_load(partitions_to_rewrite, rows, load_day, report)
    return None if partitions_to_rewrite else upserts


def append_new_snapshots(
    records: DataFrame,
    silver: SilverTable,
    set_aside_folder: str,
    genre_names: Mapping[int, str] = STANDARD_GENRES,
    *,
    load_day: date | None = None,
) -> DataFrame:
    """Append and return the snapshots not yet in Silver, regardless of source file.

    Snapshots are keyed by movie ID and ingestion timestamp. Records without a parseable timestamp
    cannot be deduplicated on redelivery, so they are quarantined in `set_aside_folder` instead.
    """

    def append_snapshots() -> DataFrame:
        silver.recover()
        timestamped = cleaning.with_parsed_timestamp(records)
        runs = cleaning.get_run_timestamps(timestamped)
        existing = runs.narrow(silver.read_for(runs.table))
        new_snapshots = cleaning.filter_and_deduplicate_by_run(timestamped).join(
            deduplicate_snapshots(existing), ["id", "ingestion_timestamp"], "left_anti"
        )
        new_rows = materialize(cleaning.to_silver(new_snapshots, genre_names))
        if not new_rows.isEmpty():
            silver.append_load(new_rows, load_day)
        return new_rows

    quarantine_records = partial(
        _quarantine_missing_timestamps, records, set_aside_folder
    )
    appended, _ = run_concurrently(silver.spark, [append_snapshots, quarantine_records])
    return appended.select(*schemas.SILVER.names)


def _read_pending_files(
    bronze: BronzeSource, silver: SilverTable, only: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the listing and lines of the files not marked as processed in the Silver log."""
    log_entries = silver.read_log()
    status = col("status")
    if only is not None:
        only = materialize(
            filter_new_keys(log_entries.filter(status == "loaded"), only, "source_file")
        )
    files = bronze.listing(only)
    if silver.has_log():
        attempts = filter_to_key_range(log_entries, files, "source_file").select(
            *alias_columns(tried_file="source_file", tried_revision="revision"), status
        )
        is_unchanged = coalesce(
            col("revision") == col("tried_revision"), status == "empty"
        )
        is_same_file = col("source_file") == col("tried_file")
        is_processed = is_same_file & ((status == "loaded") | is_unchanged)
        only = files = files.join(attempts, is_processed, "left_anti")
    # Zero-byte files have no lines, so add a blank placeholder line for each.
    placeholders = files.filter("has_no_bytes").select("source_file", lit(1), lit(""))
    lines = bronze.lines(only).select(*schemas.BRONZE_LINES.names).union(placeholders)
    return files, lines.filter(is_listing_file("source_file", bronze.prefix))


def _find_rows_to_upsert(
    incoming: DataFrame, silver: SilverTable
) -> tuple[DataFrame, list[str]]:
    """Return rows that are new or supersede a later line, and the superseded rows' partitions."""
    start_date = _earliest_partition_for_files(incoming, silver)
    if start_date is None:
        return incoming, []
    existing = silver.read_since(start_date).select(
        *_DEDUP_KEY, col("line_no").alias("stored_line_no"), *PARTITION_COLUMNS
    )
    is_earlier_line = col("line_no") < col("stored_line_no")
    joined = incoming.join(existing, _DEDUP_KEY, "left")
    upserts = materialize(joined.filter(isnull("stored_line_no") | is_earlier_line))
    return upserts.select(*incoming.columns), silver.partitions_of(
        upserts.filter(is_earlier_line)
    )


def _earliest_partition_for_files(df: DataFrame, silver: SilverTable) -> date | None:
    """Return the earliest partition date that may hold rows from the source files in `df`.

    Rows are partitioned by load date or, after compaction, by ingestion date. Returns None if all
    files are new.
    """
    if not silver.has_log():
        return None
    files = df.groupBy("source_file").agg(F.min(to_utc_date()).alias("stamp_day"))
    load_day = folder_date(substring_index("output_path", "/", -5))
    logged_files = filter_to_key_range(silver.read_log(), files, "source_file").join(
        files, "source_file"
    )
    return logged_files.agg(F.min(least(load_day, "stamp_day"))).first()[0]


def _quarantine_missing_timestamps(records: DataFrame, folder: str) -> None:
    table = Table(records.sparkSession, folder, schemas.BRONZE_RECORDS)
    table.recover()
    invalid_records = records.filter(passes_quality_gate() & parse_stamp().isNull())
    table.append(
        rebalance_for_write(
            invalid_records.join(table.read(), schemas.LINEAGE.names, "left_anti")
        )
    )

"""Separate valid Bronze files from malformed files that need repair."""

import logging

from pyspark.sql import DataFrame

from filmstrata import schemas
from filmstrata.operators.joins import Lookup
from filmstrata.plans.bronze import (
    find_malformed_lines,
    find_failed_files,
    parse_records_excluding_failed_files,
)
from filmstrata.sources.parquet import rebalance_for_write
from filmstrata.sources.table import Table
from filmstrata.workspace import generate_unique_name

log = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = schemas.struct(
    schemas.BRONZE_LINES, bad_lines=schemas.BIGINT, good_lines=schemas.BIGINT
)


def read_records(lines_df: DataFrame, report_folder: str) -> DataFrame:
    """Parse typed records from valid files and write a new report listing any failed files."""
    failed_files = find_failed_files(lines_df)
    if not failed_files.is_empty():
        report_path = f"{report_folder}/{generate_unique_name('failed_files')}"
        failed_files.table.write.parquet(report_path)
        log.warning(
            "some Bronze files have bad lines and were skipped; see %s", report_path
        )
    return parse_records_excluding_failed_files(lines_df, failed_files)


def quarantine_files(lines_df: DataFrame, path: str) -> DataFrame:
    """Copy all lines of each failed file to the table at `path` and return its malformed lines.

    Files already in quarantine are skipped. Once repaired, the lines can be loaded from the
    quarantine table as `BronzeLines`.
    """
    quarantine = Table(lines_df.sparkSession, path, _QUARANTINE_SCHEMA)
    if not quarantine.is_new():
        existing_files = Lookup(
            quarantine.read().select("source_file").distinct(), ["source_file"]
        )
        lines_df = existing_files.join(lines_df, "left_anti", spread_by=["line_no"])
    failed_files = find_failed_files(lines_df)
    if not failed_files.is_empty():
        quarantine.append(
            rebalance_for_write(failed_files.join(lines_df, spread_by=["line_no"]))
        )
    return find_malformed_lines(quarantine.read())

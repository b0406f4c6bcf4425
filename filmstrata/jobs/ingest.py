"""Ingest fetched pages into Bronze."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from filmstrata import schemas
from filmstrata.operators.joins import Lookup
from filmstrata.plans.pages import (
    assemble_runs,
    partition_pages_by_run,
    build_run_files,
)
from filmstrata.sources.bronze_files import BronzeFolder

log = logging.getLogger(__name__)


def ingest_pages(pages: DataFrame, bronze: BronzeFolder) -> DataFrame:
    """Write one NDJSON file per complete run and return the status and `path` of every run.

    Files are named after their run, so reruns are idempotent, and pages of already ingested runs
    are not parsed again. A run with an invalid or missing page is reported but not written.
    """
    previous_reports = bronze.reports(schemas.INGEST_REPORT)
    if previous_reports is None:
        return _write_bronze_runs(pages, bronze)
    ingested_runs = previous_reports.filter(col("status") == "success").dropDuplicates(
        ["run_at"]
    )
    runs = pages.select("run_at").distinct()
    report = ingested_runs.join(runs, "run_at", "left_semi")
    pending_runs = Lookup(runs.join(ingested_runs, "run_at", "left_anti"), ["run_at"])
    if pending_runs.is_empty():
        return report
    pending_pages = pending_runs.join(pages, "left_semi", spread_by=["page_no"])
    return report.unionByName(_write_bronze_runs(pending_pages, bronze))


def _write_bronze_runs(pages: DataFrame, bronze: BronzeFolder) -> DataFrame:
    report = bronze.write(build_run_files(assemble_runs(partition_pages_by_run(pages))))
    if failed_count := report.filter(col("status") == "failed").count():
        log.warning(
            "%d runs have a bad page; see the reports in %s",
            failed_count,
            bronze.folder,
        )
    return report

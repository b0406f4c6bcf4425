"""End-to-end pipeline from fetched pages to published Gold tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substr

from filmstrata.functions.columns import zero_if_null
from filmstrata.jobs.gold_refresh import refresh_if_stale
from filmstrata.jobs.ingest import ingest_pages
from filmstrata.jobs.silver_load import load_files
from filmstrata.operators.joins import filter_new_keys
from filmstrata.rules import STANDARD_GENRES
from filmstrata.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerCounts:
    """Counts of Bronze records in complete runs, rows added to Silver, and rows per Gold table."""

    bronze_records: int
    silver_rows_added: int
    gold_refreshed: bool
    gold_rows: dict[str, int]


def run_lake(
    pages: DataFrame,
    lake: Lake,
    as_of: datetime | None = None,
    genre_names: Mapping[int, str] = STANDARD_GENRES,
) -> LayerCounts:
    """Ingest `pages` into Bronze, load those files into Silver, and refresh Gold if Silver changed.

    Each layer determines its own pending work, so rerunning after an interruption produces the
    same lake. Bronze files from other writers must be loaded separately with `load_files`.
    """
    runs_df = ingest_pages(pages, lake.bronze)
    source_file = substr("path", lit(len(lake.root) + 2)).alias("source_file")
    ingested_df = runs_df.dropna(subset="path").select(source_file)
    lake.silver.recover()
    pending_df = filter_new_keys(lake.silver.read_log(), ingested_df, "source_file")
    load_report_df = load_files(
        lake.bronze, lake.silver, genre_names, only=pending_df
    ).report
    refreshed = refresh_if_stale(lake.silver, lake.gold, as_of)
    totals_df = _sum_report_column(runs_df, "record_count").union(
        _sum_report_column(load_report_df, "records_processed")
    )
    row_counts = dict(totals_df.union(lake.gold.row_counts()).collect())
    counts = LayerCounts(
        bronze_records=row_counts.pop("record_count"),
        silver_rows_added=row_counts.pop("records_processed"),
        gold_refreshed=refreshed,
        gold_rows=row_counts,
    )
    log.info("%s: %s", lake.root, counts)
    return counts


def _sum_report_column(report_df: DataFrame, column_name: str) -> DataFrame:
    return report_df.agg(lit(column_name), zero_if_null(F.sum(column_name)))

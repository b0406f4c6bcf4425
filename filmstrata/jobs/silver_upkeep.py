"""Silver maintenance jobs. Only the affected date partitions are rewritten."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from filmstrata import schemas
from filmstrata.functions.times import to_utc_date
from filmstrata.operators.keyed import first_per_key
from filmstrata.plans import cleaning
from filmstrata.rules import STANDARD_GENRES
from filmstrata.sources.catalog import Catalog
from filmstrata.sources.mixed_layouts import list_parquet_files, read_mixed_parquet
from filmstrata.sources.parquet import rebalance_for_write
from filmstrata.sources.silver_table import (
    SilverTable,
    partition_by_day,
    partition_date_column,
)
from filmstrata.workspace import materialize


def reprocess_runs(
    records: DataFrame,
    silver: SilverTable,
    genre_names: Mapping[int, str] = STANDARD_GENRES,
) -> None:
    """Reprocess the runs in `records`, replacing all of their existing Silver rows.

    Runs are identified by ingestion timestamp, including from records that fail the quality gate,
    so a run may end up with no rows. Other runs and rows without a timestamp are left unchanged.
    """
    silver.recover()
    timestamped = cleaning.with_parsed_timestamp(records)
    runs = cleaning.get_run_timestamps(timestamped)
    if runs.is_empty():
        return
    existing = silver.read_for(runs.table)
    partitions = silver.partitions_of(
        runs.join(existing, "left_semi", spread_by=["id"])
    )
    unchanged = runs.join(
        existing.filter(silver.is_in(partitions)), "left_anti", spread_by=["id"]
    )
    if not runs.is_small():
        unchanged = rebalance_for_write(unchanged, *silver.partition_by)
    cleaned = cleaning.to_silver(
        cleaning.filter_and_deduplicate_by_run(timestamped), genre_names
    )
    silver.replace(
        partitions, unchanged.unionByName(partition_by_day(cleaned, to_utc_date()))
    )


def compact(silver: SilverTable, since: date | None = None) -> None:
    """Deduplicate Silver and compact it into a few files per ingestion date.

    With `since`, only partitions from that date onward are rewritten, and their rows with an
    earlier or null timestamp move to the `since` partition. Deduplicated rows keep the lineage of
    the first file. The log is compacted as well.
    """
    silver.recover()
    existing = silver.read()
    target_date = to_utc_date()
    if since is not None:
        existing = existing.filter(partition_date_column() >= lit(since))
        target_date = greatest(target_date, lit(since))
    # Rows are compared column by column, so put the most selective columns first.
    columns = list(dict.fromkeys(["ingestion_timestamp", *schemas.SILVER.names]))
    lineage = schemas.LINEAGE.names
    deduplicated = first_per_key(existing.select(*columns, *lineage), columns, lineage)
    partitions = (
        silver.partitions() if since is None else silver.partitions_of(existing)
    )
    silver.replace(partitions, partition_by_day(deduplicated, target_date))
    silver.compact_log()


def import_mixed_schema_files(
    source_dir: str, silver: SilverTable, catalog: Catalog
) -> DataFrame:
    """Import Parquet files whose schemas may differ and return the Silver table.

    Files in `source_dir` are not modified. Rows are partitioned by ingestion date and file names
    are written to the Silver log in the same commit, so the next call imports only new files.
    """
    silver.recover()
    files = list_parquet_files(silver.spark, source_dir)
    source_files = files.select("source_file")
    new_files = materialize(
        source_files.join(silver.read_log(), "source_file", "left_anti")
    )
    if not new_files.isEmpty():
        rows = read_mixed_parquet(files, new_files, schemas.SILVER)
        silver.append_history(rows, new_files.withColumn("status", lit("adopted")))
    return catalog.sync_silver(silver).select(*schemas.SILVER.names)

"""Storage for the Silver history table."""

from collections.abc import Collection
from datetime import date, datetime, time
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, least, lit

from filmstrata.functions.object_keys import date_partition_values
from filmstrata.functions.times import to_utc_date, timestamp_literal, utc_today
from filmstrata.schemas import LINEAGE, LOAD_LOG, SILVER, struct
from filmstrata.sources.parquet import rebalance_for_write, align_to_schema
from filmstrata.sources.table import Table

PARTITION_COLUMNS = ("year", "month", "day")

_ROW_SCHEMA = struct(SILVER, LINEAGE)


class PartitionRangeSize(NamedTuple):
    """Total size in bytes of the day partitions from `first_day` onward."""

    first_day: date
    size: int


class SilverTable(Table):
    """Silver rows and their Bronze lineage, partitioned by `year=/month=/day=`.

    Loads write to the load date partition to avoid a shuffle, and compaction later repartitions
    rows by ingestion date. Readers can therefore prune old partitions, except the few marked under
    `_ahead` as containing later timestamps. The log records the outcome of every Bronze file.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _ROW_SCHEMA, PARTITION_COLUMNS, LOAD_LOG)

    def read_since(self, start_date: date) -> DataFrame:
        """Read partitions that may hold rows ingested since `start_date`, plus undated files."""
        markers = (
            name.split("_") for name in self._files.children(f"{self.path}/_ahead")
        )
        marked_dates = {
            date.fromisoformat(day)
            for day, max_date in markers
            if max_date >= start_date.isoformat()
        }
        partition_date = partition_date_column()
        predicate = partition_date.isNull() | (partition_date >= lit(start_date))
        if marked_dates:
            predicate |= partition_date.isin(*marked_dates) & (
                to_utc_date() >= lit(start_date)
            )
        return self.read().filter(predicate)

    def read_for(self, rows: DataFrame) -> DataFrame:
        """Read partitions that may contain any of the ingestion timestamps in `rows`."""
        return self.read_since(rows.agg(F.min(to_utc_date())).first()[0] or date.max)

    def folder_of(self, day: date) -> str:
        """Return the partition path for `day`."""
        return f"{self.path}/{day:year=%Y/month=%m/day=%d}/"

    def extent_since(self, start_date: date) -> PartitionRangeSize:
        """Return the total size of the partitions from `start_date` onward.

        Unlike the table version, this changes when an external tool adds or removes a file.
        """
        paths = (f"{self.path}/{partition}/" for partition in self.partitions())
        recent_paths = (path for path in paths if path >= self.folder_of(start_date))
        return PartitionRangeSize(start_date, sum(map(self._files.size, recent_paths)))

    def is_new(self) -> bool:
        """Return True if the table has no rows yet, including externally written partitions."""
        return super().is_new() and not self.partitions()

    def replace(
        self, partitions: Collection[str], rows: DataFrame, *args, **kwargs
    ) -> None:
        """Replace partitions, rejecting other layouts as day partitions would hide their files."""
        names = self._files.visible_children(self.path)
        if names and not any(name.startswith("year=") for name in names):
            raise ValueError(
                f"{self.path} has no day folders; adopt its files into a new table"
            )
        super().replace(partitions, rows, *args, **kwargs)

    def start_from(self, rows: DataFrame) -> None:
        """Seed a new table with cleaned historical rows. No-op if the table is already in use."""
        if self.is_new():
            self.append_history(rows)

    def append_load(
        self,
        rows: DataFrame,
        load_date: date | None = None,
        report: DataFrame | None = None,
    ) -> None:
        """Append cleaned rows to the `load_date` partition (default: today) and log `report`."""
        load_date = load_date or utc_today()
        self.replace_on_load(
            (),
            with_load_date_partition(align_to_schema(rows, _ROW_SCHEMA), load_date),
            load_date,
            report,
        )

    def replace_on_load(
        self,
        partitions: Collection[str],
        partitioned_rows: DataFrame,
        load_date: date,
        report: DataFrame | None,
    ) -> None:
        """Run `replace`, marking the `load_date` partition if it receives later timestamps."""
        self.replace(
            partitions,
            partitioned_rows,
            report,
            partial(self._note_if_ahead, load_date),
        )

    def append_history(self, rows: DataFrame, log: DataFrame | None = None) -> None:
        """Append cleaned historical rows, partitioned by ingestion date."""
        self.append(
            partition_by_day(align_to_schema(rows, _ROW_SCHEMA), to_utc_date()), log
        )

    def _note_if_ahead(self, load_date: date, written_rows: DataFrame) -> None:
        is_future = col("ingestion_timestamp") > timestamp_literal(
            datetime.combine(load_date, time.max)
        )
        future_rows = written_rows.filter(
            is_future & (partition_date_column() == lit(load_date))
        )
        if max_date := future_rows.agg(
            F.max(least(to_utc_date(), lit(date.max)))
        ).first()[0]:
            self._files.write_text(f"{self.path}/_ahead/{load_date}_{max_date}", "")


def with_load_date_partition(rows: DataFrame, load_date: date) -> DataFrame:
    """Add the partition columns for `load_date`."""
    return rows.withColumns(date_partition_values(lit(load_date)))


def partition_by_day(rows: DataFrame, date_col: Column) -> DataFrame:
    """Add partition columns from `date_col`, rebalancing by day to avoid small files."""
    rebalanced_rows = rebalance_for_write(rows.withColumn("_day", date_col), "_day")
    return rebalanced_rows.withColumns(date_partition_values(col("_day"))).drop("_day")


def partition_date_column() -> Column:
    """Return a row's partition date, or null for the partition of rows without a timestamp."""
    year, month, day = PARTITION_COLUMNS
    return concat(year, lit("-"), month, lit("-"), day).try_cast("date")

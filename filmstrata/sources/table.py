"""Parquet tables with atomic, crash-safe writes.

A failed Spark append can leave partial output, and a partition overwrite deletes old files before
the new ones are in place. Each change is therefore written in full under `_staged`, committed with
a pending marker, and only then applied. Before the commit the table is untouched. After it, `read`
includes the change and the next writer finishes applying it. Concurrent writers are not supported.

Changes are applied by renaming. Replaced directories are moved to `_replaced` and never deleted.
"""

import json
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, concat, concat_ws, lit
from pyspark.sql.types import StructType

from filmstrata.operators.bounded import collect_at_most
from filmstrata.schemas import STRING, struct
from filmstrata.sources.files import FileSystemClient
from filmstrata.sources.parquet import (
    empty_frame,
    rebalance_for_write,
    read_or_empty,
    align_to_schema,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LOG_FOLDER = "_log/entries"
_MAX_PARTITIONS = 100_000


class _StagedChange(NamedTuple):
    """A change's staging directory, the directories it replaces, and whether it adds rows."""

    folder: str
    outdated: list[str]
    has_rows: bool

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


class Table:
    """A Parquet table with a fixed schema, partitioned by string columns.

    Rows are not repartitioned on write; callers use `rebalance_for_write` to avoid small files.
    A change can include `log` rows, which are committed atomically with it. Jobs use the log to
    track which inputs they have processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        log_schema: StructType | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = tuple(partition_by)
        self.schema = struct(schema, **dict.fromkeys(self.partition_by, STRING))
        self._log_schema = log_schema
        self._log_path = f"{self.path}/{_LOG_FOLDER}"
        self._files = FileSystemClient(spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, including partition columns. An unwritten table reads as empty."""
        df = read_or_empty(self.spark, self.path, self.schema)
        for change in self._pending():
            retained_df = df.filter(~self.is_in(self._still_outdated(change)))
            df = retained_df.unionByName(self._staged_rows(change.folder))
        return df

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. Only valid for append-only tables."""
        self._files.make_folder(self.path)
        return self.spark.readStream.schema(self.schema).parquet(self.path)

    def read_log(self) -> DataFrame:
        """Read the log entries of all committed changes."""
        log_df = read_or_empty(self.spark, self._log_path, self._log_schema)
        for change in self._pending():
            staged_df = read_or_empty(
                self.spark, f"{change.folder}/log", self._log_schema
            )
            log_df = (
                staged_df
                if _LOG_FOLDER in self._still_outdated(change)
                else log_df.unionByName(staged_df)
            )
        return log_df

    def require_folder(self) -> None:
        """Raise if the table path does not exist, since it would otherwise read as empty."""
        if not self._files.exists(self.path):
            raise FileNotFoundError(f"there is no table at {self.path}")

    def has_log(self) -> bool:
        """Return whether any applied change has written log entries."""
        return self._files.exists(self._log_path)

    def version(self) -> str | None:
        """Return a token that changes with the data, or None before any rows are written."""
        return self._files.read_text(f"{self.path}/_VERSION")

    def is_new(self) -> bool:
        """Recover any interrupted change, then return whether no rows have been written yet."""
        self.recover()
        return self.version() is None

    def partitions(self) -> list[str]:
        """List the table's partition paths, such as `year=2026/month=01/day=05`."""
        paths = [""] if self.partition_by else []
        for name in self.partition_by:
            paths = [
                f"{path}/{child}"
                for path in paths
                for child in self._files.children(self.path + path)
                if child.startswith(f"{name}=")
            ]
        return [path[1:] for path in paths]

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition path."""
        segments = (
            concat(lit(f"{name}="), coalesce(name, lit(_NULL_PARTITION)))
            for name in self.partition_by
        )
        return concat_ws("/", *segments)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition paths of `rows`."""
        partitions_df = rows.select(self.partition_name()).distinct()
        return [
            row[0]
            for row in collect_at_most(partitions_df, _MAX_PARTITIONS, "partitions")
        ]

    def is_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate that selects the given partitions and prunes all others."""
        return self.partition_name().isin(list(partitions))

    def append(self, rows: DataFrame, log: DataFrame | None = None) -> None:
        """Append rows atomically."""
        self.replace((), rows, log)

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        log: DataFrame | None = None,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically drop `partitions` and add `rows`, which may be derived from this table.

        `before_commit` is called with the staged rows before they become visible to readers.
        """
        with self._files.staging_folder(f"{self.path}/_staged") as staging_dir:
            self._writer(rows.select(*self.schema.names)).parquet(f"{staging_dir}/rows")
            if log is not None:
                entries_df = rebalance_for_write(align_to_schema(log, self._log_schema))
                _disable_success_marker(entries_df.write).parquet(f"{staging_dir}/log")
            if before_commit:
                before_commit(self._staged_rows(staging_dir))
            self.recover()
            self._apply(self._mark(staging_dir, partitions))

    def compact_log(self) -> None:
        """Compact the small files that accumulate in the log with each change."""
        self.recover()
        if len(self._files.children(self._log_path)) > 1:
            self.replace(
                [_LOG_FOLDER], empty_frame(self.spark, self.schema), self.read_log()
            )

    def recover(self) -> None:
        """Finish applying any change that an earlier run left pending."""
        for change in self._pending():
            self._apply(change)

    def _mark(self, staging_dir: str, partitions: Collection[str]) -> _StagedChange:
        """Commit a staged change by creating its pending marker with a single rename."""
        marker = {
            "outdated": [
                path for path in partitions if self._files.exists(f"{self.path}/{path}")
            ],
            "has_rows": bool(self._files.children(f"{staging_dir}/rows")),
        }
        self._files.write_text(f"{staging_dir}/_DRAFT", json.dumps(marker))
        self._files.rename(f"{staging_dir}/_DRAFT", f"{staging_dir}/_PENDING")
        return _StagedChange(staging_dir, **marker)

    def _pending(self) -> list[_StagedChange]:
        staging_root = f"{self.path}/_staged"
        staging_dirs = (
            f"{staging_root}/{name}" for name in self._files.children(staging_root)
        )
        markers = {
            path: self._files.read_text(f"{path}/_PENDING") for path in staging_dirs
        }
        return [
            _StagedChange(path, **json.loads(text))
            for path, text in markers.items()
            if text
        ]

    def _apply(self, change: _StagedChange) -> None:
        """Apply a staged change. Idempotent, so it is safe to retry after a partial failure."""
        if outdated_dirs := self._still_outdated(change):
            archive_dir = f"{self.path}/_replaced/{change.name}"
            for subdir in outdated_dirs:
                self._files.move(f"{self.path}/{subdir}", f"{archive_dir}/{subdir}")
            self._files.write_text(f"{change.folder}/_CLEARED", "")
        self._files.move(f"{change.folder}/rows", self.path)
        self._files.move(f"{change.folder}/log", self._log_path)
        # Write the version last, so a reader that sees it also finds all of its rows in place.
        if change.has_rows or set(change.outdated) - {_LOG_FOLDER}:
            self._files.write_text(f"{self.path}/_VERSION", change.name)
        self._files.rename(f"{change.folder}/_PENDING", f"{change.folder}/_APPLIED")

    def _still_outdated(self, change: _StagedChange) -> list[str]:
        """Return the directories a change replaces, or an empty list once all are archived."""
        return (
            [] if self._files.exists(f"{change.folder}/_CLEARED") else change.outdated
        )

    def _staged_rows(self, staging_dir: str) -> DataFrame:
        return read_or_empty(self.spark, f"{staging_dir}/rows", self.schema)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = _disable_success_marker(rows.write)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


def _disable_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")

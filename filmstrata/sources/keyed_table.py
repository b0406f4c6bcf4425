"""Tables with one row per key, updated through upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from filmstrata.operators.joins import filter_to_key_range
from filmstrata.operators.keyed import latest_per_key
from filmstrata.sources.files import FileSystemClient
from filmstrata.sources.parquet import rebalance_for_write
from filmstrata.sources.table import Table

MAX_BATCHES = 16


class KeyedTable:
    """A merge-on-read table: upserts append numbered batches, reads return the latest row per key.

    When the batch count exceeds `max_batches`, the newer half is compacted into one batch. To limit
    write amplification, an older batch is included only if it is no larger than all newer batches
    combined.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_batches: int = MAX_BATCHES,
    ):
        self._table = Table(spark, path, schema, partition_by=["batch"])
        self._keys = list(keys)
        self._max_batches = max_batches
        self._files = FileSystemClient(spark, path)
        if any(
            not name.startswith("batch=") for name in self._files.visible_children(path)
        ):
            raise ValueError(f"{path} holds something other than numbered batches")

    def read(self) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame if nothing has been written."""
        return self._latest(self._table.read())

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest stored row for each key in `keys_df`, which is evaluated twice."""
        in_range_df = filter_to_key_range(self._table.read(), keys_df, self._keys[0])
        return self._latest(in_range_df.join(keys_df, self._keys, "left_semi"))

    def recover(self) -> None:
        """Complete an interrupted upsert."""
        self._table.recover()

    def is_new(self) -> bool:
        """Return True if no rows have been written yet."""
        return self._table.is_new()

    def upsert(self, changes: DataFrame, batch_no: int | None = None) -> None:
        """Insert or replace rows by key. Keys in `changes` must be unique and non-null.

        Streaming callers pass `batch_no` for idempotency: an already written batch is skipped.
        """
        self.recover()
        next_batch_no = max(self._batch_numbers(), default=-1) + 1
        if batch_no is None or batch_no >= next_batch_no:
            self._table.append(
                _with_batch_number(
                    changes, next_batch_no if batch_no is None else batch_no
                )
            )
        if len(batch_numbers := self._batch_numbers()) > self._max_batches:
            self._merge_newest(batch_numbers)

    def _merge_newest(self, batch_numbers: list[int]) -> None:
        partitions, total_bytes = [], 0
        for partition in (f"batch={batch_no}" for batch_no in reversed(batch_numbers)):
            size_bytes = self._files.size(f"{self._table.path}/{partition}")
            if len(partitions) > self._max_batches // 2 and size_bytes > total_bytes:
                break
            partitions.append(partition)
            total_bytes += size_bytes
        compacted_df = self._latest(
            self._table.read().filter(self._table.is_in(partitions))
        )
        self._table.replace(
            partitions, _with_batch_number(compacted_df, batch_numbers[-1])
        )

    def _batch_numbers(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch=")) for name in self._table.partitions()
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        typed_df = df.withColumn("batch", col("batch").cast("bigint"))
        return latest_per_key(typed_df, self._keys, "batch").drop("batch")


def _with_batch_number(df: DataFrame, batch_no: int) -> DataFrame:
    return rebalance_for_write(df).withColumn("batch", lit(str(batch_no)))

"""Joins for skewed keys or inputs of very different sizes."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StringType

from filmstrata.functions.columns import zero_if_null
from filmstrata.workspace import materialize

_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


class Lookup:
    """A lookup table for skewed joins. It must have few rows per key and no nested columns.

    The table is materialized and its size estimated, unless `size_bytes` gives an upper bound. It
    is broadcast if it fits within the session's broadcast threshold; otherwise joins are salted.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], size_bytes: int | None = None
    ):
        self.table = materialize(table) if size_bytes is None else table
        self._keys = list(keys)
        self._size_bytes = (
            _estimate_size_bytes(self.table) if size_bytes is None else size_bytes
        )

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self._size_bytes == 0

    def is_small(self) -> bool:
        """Return whether the table is small enough to broadcast, which avoids a shuffle."""
        return self._size_bytes <= _get_broadcast_threshold(self.table.sparkSession)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Pre-filter `df` to matching keys with a semi join, if the table can be broadcast."""
        if not self.is_small():
            return df
        return df.join(broadcast(self.table), self._keys, "left_semi")

    def join(
        self, df: DataFrame, how: str = "inner", *, spread_by: Sequence[str]
    ) -> DataFrame:
        """Join `df` to the lookup table.

        The salt is derived from the `spread_by` columns, which should vary within a join key. Rows
        with equal values in those columns share a salt and rely on Spark's own skew join handling.
        """
        if self.is_small():
            return df.join(broadcast(self.table), self._keys, how)
        # Replicate each lookup row only for the salts that occur with its key, so rare keys add
        # no overhead and the replicated table is never larger than `df`.
        salted_df = df.withColumn("_salt", _salt(df.sparkSession, spread_by))
        replicated_df = (
            salted_df.select(*self._keys, "_salt")
            .distinct()
            .join(self.table, self._keys)
        )
        return salted_df.join(replicated_df, [*self._keys, "_salt"], how).drop("_salt")


def filter_to_key_range(
    existing_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter `existing_df` to rows between the minimum and maximum `key` in `batch_df`.

    File names and timestamps increase over time, so a batch only joins to a small range of the log.
    """
    if existing_df.isEmpty():
        return existing_df
    min_key, max_key = batch_df.agg(
        F.min(key).cast("string"), F.max(key).cast("string")
    ).first()
    bounds = (
        lit(bound).cast(existing_df.schema[key].dataType)
        for bound in (min_key, max_key)
    )
    return existing_df.filter(col(key).between(*bounds))


def filter_new_keys(existing_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `batch_df` whose `key` is not in `existing_df`. Reads `batch_df` twice."""
    return batch_df.join(
        filter_to_key_range(existing_df, batch_df, key), key, "left_anti"
    )


def _salt(spark: SparkSession, spread_by: Sequence[str]) -> Column:
    """Return a salt below the shuffle partition count that is deterministic across task retries."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*spread_by), lit(num_partitions))


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = lit(8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += zero_if_null(octet_length(field.name))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * _BYTE_UNITS[unit]

"""Materialize full-corpus results with a low memory and disk footprint."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from filmstrata.workspace import materialize_to_parquet

_LOW_FOOTPRINT_CONF = {
    # Keep batches small: the executor and its Python worker hold several copies of each one.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Shuffle files would otherwise stay on disk until a later garbage collection. Deleting them is
    # safe because downstream steps read the materialized table.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def lean_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files right after each write."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_CONF}
    try:
        for key, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def store(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared directory using `lean_writes`, and read them back."""
    with lean_writes(rows.sparkSession):
        return materialize_to_parquet(rows)

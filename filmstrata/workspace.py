"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from filmstrata.functions.times import utc_now

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder, removed when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="filmstrata-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a unique, time-sortable name for a directory or database."""
    return f"{prefix}_{utc_now():%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:16]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, for a result that is reused or must not change between reads."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, for the state of an iterative algorithm.

    A checkpoint inherits its plan's size estimate, and estimates multiply with every join in every
    iteration until query planning stalls. A Parquet table reports its actual size.
    """
    path = f"{get_checkpoint_dir(rows.sparkSession)}/{generate_unique_name('table')}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently. Wait for all before raising the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

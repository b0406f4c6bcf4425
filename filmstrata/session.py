"""SparkSession configuration for the CLI."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Use RocksDB because per-movie streaming state would not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on `cores` local threads, or on the master set by `spark-submit`.

    The library itself works with any session: it preserves the session's configuration and does
    not depend on the session time zone.
    """
    builder = SparkSession.builder.appName("filmstrata")
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()

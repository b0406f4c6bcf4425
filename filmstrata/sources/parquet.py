"""Read and write plain Parquet folders with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from filmstrata.sources.files import FileSystemClient

# Streams process a backlog in micro-batches of this size, so a failure replays only one batch.
BATCH_BYTES = 256 << 30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files at `path`, or return an empty DataFrame if it does not exist."""
    if not FileSystemClient(spark, path).exists(path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(path)


def stream_files(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files as they arrive at `path`. Each micro-batch has at least one file."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def stream_binary_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Stream one row per new file under `folder`. Files are opened only if `content` is read."""
    FileSystemClient(spark, folder).make_folder(folder)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
    return reader.load(folder, maxBytesPerTrigger=BATCH_BYTES)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in `schema`, filling missing ones with nulls."""
    missing_fields = (field for field in schema if field.name not in df.columns)
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_columns).select(*schema.names)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance partitions before writing. Spark splits any that are too large for one task."""
    return df.hint("rebalance", *partition_by)


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a path that does not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a fully recomputable table and read it back.

    Raises FileExistsError if `path` contains anything but an earlier version of the table.
    """
    if not _is_safe_to_overwrite(df, path):
        raise FileExistsError(
            f"{path} holds something other than an earlier version of this table"
        )
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_safe_to_overwrite(df: DataFrame, path: str) -> bool:
    fs = FileSystemClient(df.sparkSession, path)
    names = fs.visible_children(path)
    if fs.is_file(path) or not all(name.endswith(".parquet") for name in names):
        return False
    return not names or df.sparkSession.read.parquet(path).columns == df.columns

"""Read Parquet files with differing columns and numeric types as one table.

Writers that infer a schema per file convert integer columns containing nulls to doubles, and
older files lack newer columns. Spark's schema merging rejects the type mismatch.

Nanosecond timestamps, as written by pandas, require `spark.sql.legacy.parquet.nanosAsLong`.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    regexp_replace,
    timestamp_micros,
)
from pyspark.sql.types import DataType, StructField, StructType, TimestampType

from filmstrata.functions.times import to_utc_ntz
from filmstrata.operators.joins import Lookup
from filmstrata.schemas import BIGINT, TIMESTAMP
from filmstrata.sources import task_files
from filmstrata.sources.parquet import empty_frame
from filmstrata.workspace import materialize


def list_parquet_files(spark: SparkSession, folder: str) -> DataFrame:
    """List Parquet files recursively, with their `path`, `folder` and URI (`source_file`)."""
    listing = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    parent = regexp_replace("path", r"/[^/]*\z", "").alias("folder")
    return listing.select("path", parent, _source_file())


def read_mixed_parquet(
    files: DataFrame, source_files: DataFrame, schema: StructType
) -> DataFrame:
    """Read the `files` whose `source_file` is in `source_files` and conform them to `schema`.

    `files` is the output of `list_parquet_files`. Executors read the footers, and each distinct
    file schema gets one scan. Scans use folder globs, listing individual files only when a folder
    has mixed schemas or is partially selected.
    """
    spark = files.sparkSession
    selected = files.join(source_files, "source_file", "left_semi")
    file_layouts = materialize(
        selected.mapInArrow(
            task_files.read_layouts, f"{selected.schema.toDDL()}, layout string"
        )
    )
    layout_counts = file_layouts.groupBy("folder", "layout").count()
    full_scan_folders = layout_counts.join(
        files.groupBy("folder").count(), ["folder", "count"], "left_semi"
    )
    scan_paths = full_scan_folders.select("layout", "folder", lit("/*.parquet")).union(
        file_layouts.join(full_scan_folders, "folder", "left_anti").select(
            "layout", "path", lit("")
        )
    )
    paths_by_layout: dict[str, list[str]] = {}
    for layout, path, pattern in scan_paths.collect():
        paths_by_layout.setdefault(layout, []).append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", path) + pattern
        )
    if not paths_by_layout:
        return empty_frame(spark, schema)
    scans = (
        _conform_to_schema(spark.read.parquet(*paths), schema)
        for _, paths in sorted(paths_by_layout.items())
    )
    # Globs can match files added since the listing; leave those for a later run.
    file_lookup = Lookup(file_layouts.select("source_file"), ["source_file"])
    df = file_lookup.join(
        reduce(DataFrame.union, scans), "left_semi", spread_by=schema.names[:1]
    )
    return df.select(*schema.names)


def _source_file() -> Column:
    return col("_metadata.file_path").alias("source_file")


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select `source_file` and cast the columns in `schema`, filling missing ones with nulls."""
    source_types = {field.name: field.dataType for field in df.schema}
    cast_columns = (
        _cast_field(field, source_types.get(field.name)) for field in schema
    )
    return df.select(_source_file(), *cast_columns)


def _cast_field(field: StructField, source_type: DataType | None) -> Column:
    value = lit(None) if source_type is None else col(field.name)
    if field.dataType == TIMESTAMP and source_type == TimestampType():
        value = to_utc_ntz(value)
    elif field.dataType == TIMESTAMP and source_type == BIGINT:
        value = to_utc_ntz(timestamp_micros(call_function("div", value, lit(1000))))
    return value.cast(field.dataType).alias(field.name)

"""Transformations of S3 object-created notifications and object listings for the lake's bucket."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, posexplode, when

from filmstrata.functions.columns import alias_columns
from filmstrata.functions.object_keys import (
    DATE_PARTITION_PATTERN,
    decode_key,
    folder_date,
    is_listing_file,
)
from filmstrata.rules import LISTING_PREFIX, SILVER_AREA, SILVER_PREFIX

TARGET_FILE_BYTES = 128 << 20

_SILVER_DATA_FILE_PATTERN = (
    rf"\A{re.escape(SILVER_PREFIX)}{DATE_PARTITION_PATTERN}/[^/]+\.parquet\z"
)


def parse_object_events(
    events: DataFrame, prefix: str = LISTING_PREFIX, bucket: str | None = None
) -> DataFrame:
    """Explode notifications into one row per object, flagging Bronze listing files as `accepted`.

    `events` may be a streaming DataFrame. If `bucket` is given, objects in other buckets are dropped.
    """
    records = events.select("*", posexplode("records").alias("place", "record"))
    if bucket is not None:
        records = records.filter(col("record.s3.bucket.name") == bucket)
    return records.select(
        "event_id",
        "received_at",
        *alias_columns(
            position=col("place") + 1,
            bucket_name="record.s3.bucket.name",
            object_key=decode_key("record.s3.object.key"),
        ),
    ).select(
        "*",
        is_listing_file("object_key", prefix).alias("accepted"),
        folder_date("object_key").alias("folder_date"),
    )


def summarize_silver_partitions(objects: DataFrame) -> DataFrame:
    """Summarize file counts and sizes for each Silver date partition.

    Objects that are not data files in a valid partition are grouped under a null date. A crawler
    would mistake them for separate tables.
    """
    key = col("object_key")
    partition_date = when(key.rlike(_SILVER_DATA_FILE_PATTERN), folder_date(key))
    return (
        objects.filter(key.startswith(SILVER_AREA))
        .groupBy(partition_date.alias("partition_date"))
        .agg(
            *alias_columns(
                file_count=count("*"),
                total_bytes=F.sum("size_bytes"),
                largest_bytes=F.max("size_bytes"),
                last_modified=F.max("modified_at"),
            )
        )
    )


def find_fragmented_partitions(
    objects: DataFrame, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the Silver partitions whose small files could be compacted into fewer files.

    Only files under `target_file_bytes` are counted, so a large file cannot mask fragmentation.
    """
    target_file_count = greatest(ceil(col("total_bytes") / target_file_bytes), lit(1))
    files_saved = col("file_count") - target_file_count
    return (
        summarize_silver_partitions(
            objects.filter(col("size_bytes") < target_file_bytes)
        )
        .filter(col("partition_date").isNotNull() & (files_saved > 0))
        .select(
            "partition_date",
            *alias_columns(
                small_files="file_count",
                small_bytes="total_bytes",
                files_saved=files_saved,
            ),
        )
    )

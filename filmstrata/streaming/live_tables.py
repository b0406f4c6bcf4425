"""Streaming movie and genre tables built from late, duplicate or out-of-order snapshots.

Each table is an order-independent aggregation. Partial aggregation runs before the shuffle, so a
heavily polled movie (a hot key) updates its state only once per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, regexp_extract, struct, when

from filmstrata.functions.columns import alias_columns
from filmstrata.functions.gates import has_enough_votes, has_ingestion_timestamp
from filmstrata.plans.cleaning import with_parsed_timestamp
from filmstrata.plans.genres import compute_daily_totals, rolling_windows
from filmstrata.plans.snapshots import filter_trusted_snapshots
from filmstrata.sources.parquet import empty_frame, stream_binary_files, overwrite_table
from filmstrata.sources.silver_table import PARTITION_COLUMNS, SilverTable
from filmstrata.sources.table import Table
from filmstrata.streaming.runner import StreamRunner

_TIMESTAMP_COLUMN = "ingestion_timestamp"
_LATEST_COLUMNS = ("title", "genres", "popularity", "vote_average", "vote_count")


def track_latest_movies(
    silver_df: DataFrame, path: str, runner: StreamRunner
) -> DataFrame:
    """Upsert each movie's latest metrics, first and last seen timestamps, and peak popularity."""
    movies_df = (
        filter_trusted_snapshots(silver_df)
        .groupBy("id")
        .agg(
            max_by(struct(*_LATEST_COLUMNS), _TIMESTAMP_COLUMN).alias("latest"),
            *alias_columns(
                first_seen=F.min(_TIMESTAMP_COLUMN),
                last_seen=F.max(_TIMESTAMP_COLUMN),
                peak_popularity=F.max("popularity"),
            ),
        )
        .select("id", "latest.*", "first_seen", "last_seen", "peak_popularity")
    )
    return runner.upsert(movies_df, path, ["id"])


def track_genre_windows(
    silver_df: DataFrame, path: str, runner: StreamRunner
) -> DataFrame:
    """Maintain per-genre metrics over rolling windows ending at each midnight.

    The state holds one row per genre and day. A sliding window over the raw snapshots would
    replicate each row thirty times.
    """
    return runner.rewrite(
        compute_daily_totals(filter_trusted_snapshots(silver_df)), path, rolling_windows
    )


def track_table_genre_windows(
    silver: SilverTable, path: str, runner: StreamRunner
) -> DataFrame:
    """Like `track_genre_windows`, for a Silver table whose rows may be rewritten to new files.

    Totals are stored per Silver partition. A new file triggers a recompute of its partition, so
    compaction and reprocessing never double-count rows.
    """
    spark = silver.spark
    totals_schema = compute_daily_totals(empty_frame(spark, silver.schema)).schema
    totals_table = Table(spark, f"{path}_by_folder", totals_schema, PARTITION_COLUMNS)
    partition_values = (
        regexp_extract("path", rf".*/{name}=([^/]+)/", 1) for name in PARTITION_COLUMNS
    )
    new_files_df = stream_binary_files(spark, silver.path, ".parquet")

    def publish_windows() -> DataFrame:
        totals_df = totals_table.read().filter(totals_table.is_in(silver.partitions()))
        return overwrite_table(rolling_windows(totals_df), path)

    def recompute_partitions(batch_df: DataFrame, _batch_id: int) -> None:
        affected_partitions = silver.partitions_of(batch_df)
        trusted_df = filter_trusted_snapshots(
            silver.read().filter(silver.is_in(affected_partitions))
        )
        totals_table.replace(
            affected_partitions, compute_daily_totals(trusted_df, *PARTITION_COLUMNS)
        )
        publish_windows()

    runner.run(
        new_files_df.select(*partition_values).toDF(*PARTITION_COLUMNS),
        recompute_partitions,
    )
    return publish_windows()


def track_vote_thresholds(
    records_df: DataFrame, path: str, runner: StreamRunner
) -> DataFrame:
    """Track when each movie first reached the vote threshold, and return those first seen below it.

    A late record can move `qualified_at` back to `first_seen`, dropping the movie from the result.
    """
    # The minimum struct has the earliest timestamp, with ties broken by the highest vote count.
    sort_key = struct(
        *alias_columns(at=_TIMESTAMP_COLUMN, negated_votes=-col("vote_count"))
    )
    first_qualified = F.min(when(has_enough_votes(), sort_key))
    movies_df = (
        with_parsed_timestamp(records_df.dropna(subset=["id", "vote_count"]))
        .filter(has_ingestion_timestamp())
        .groupBy("id")
        .agg(
            *alias_columns(
                first_seen=F.min(_TIMESTAMP_COLUMN),
                qualified_at=first_qualified["at"],
                votes_at_qualification=-first_qualified["negated_votes"],
            )
        )
    )
    return runner.upsert(movies_df, path, ["id"]).filter(
        col("first_seen") < col("qualified_at")
    )

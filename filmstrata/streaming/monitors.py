"""Streaming monitors for data quality and the event notifications that trigger loads."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from filmstrata.functions.columns import alias_columns
from filmstrata.functions.object_keys import is_listing_file
from filmstrata.operators.bursts import merge_slices_into_bursts, aggregate_time_slices
from filmstrata.plans.bucket import parse_object_events
from filmstrata.plans.record_checks import compute_daily_quality
from filmstrata.rules import LISTING_PREFIX
from filmstrata.streaming.runner import StreamRunner

BURST_GAP = timedelta(minutes=5)
NOTIFICATION_GRACE_PERIOD = timedelta(minutes=5)


def monitor_record_quality(
    records_df: DataFrame, path: str, runner: StreamRunner
) -> DataFrame:
    """Maintain daily missing-value counts, with an `alert` on days over the threshold."""
    return runner.rewrite(compute_daily_quality(records_df), path)


def track_notification_bursts(
    events_df: DataFrame,
    path: str,
    runner: StreamRunner,
    gap: timedelta = BURST_GAP,
    prefix: str = LISTING_PREFIX,
) -> DataFrame:
    """Sessionize listing file notifications into bursts, each of which needs only one refresh."""
    accepted_df = parse_object_events(events_df, prefix).filter("accepted")
    activity_df = aggregate_time_slices(accepted_df, "received_at", gap)

    def build_bursts(slices_df: DataFrame) -> DataFrame:
        return merge_slices_into_bursts(slices_df, gap).toDF(
            "burst_start", "burst_end", "notice_count"
        )

    return runner.rewrite(activity_df, path, build_bursts)


def track_notification_status(
    objects_df: DataFrame,
    events_df: DataFrame,
    path: str,
    runner: StreamRunner,
    grace_period: timedelta = NOTIFICATION_GRACE_PERIOD,
    prefix: str = LISTING_PREFIX,
) -> DataFrame:
    """Track each Bronze file's notification status: `on_time`, `late` or `unannounced`.

    Both streams are merged into one table by key. A stream-stream outer join would require a
    watermark, and could not retract its result when a late notification arrives.
    """
    notifications_df = parse_object_events(events_df).select(
        "object_key", "received_at"
    )
    combined_df = (
        objects_df.select("object_key", "modified_at")
        .unionByName(
            notifications_df.toDF("object_key", "first_notice"),
            allowMissingColumns=True,
        )
        .filter(is_listing_file("object_key", prefix))
    )
    timestamp_aggs = alias_columns(
        modified_at=F.max("modified_at"), first_notice=F.min("first_notice")
    )
    status = (
        when(isnull("first_notice"), "unannounced")
        .when(col("first_notice") <= col("modified_at") + grace_period, "on_time")
        .otherwise("late")
    )
    merged_df = runner.fold(
        combined_df,
        path,
        "object_key",
        lambda df: df.groupBy("object_key").agg(*timestamp_aggs),
    )
    return merged_df.filter(col("modified_at").isNotNull()).withColumn("status", status)

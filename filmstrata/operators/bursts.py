"""Sessionization of rows into bursts, in which consecutive rows are at most `gap` apart.

Spark's session window needs a grouping key to run in parallel, but these rows share one timeline.
Instead, timestamps are bucketed into slices of width `gap`. Rows in a slice always belong to the
same burst, so a plain batch or streaming aggregation can reduce them before slices are merged.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from filmstrata.functions.columns import alias_columns
from filmstrata.functions.times import to_utc_date, time_bucket
from filmstrata.operators.bounded import calendar_window


def aggregate_time_slices(df: DataFrame, time_col: str, gap: timedelta) -> DataFrame:
    """Return the `start`, `end` and `size` of each slice. `df` may be a streaming DataFrame."""
    slices = df.groupBy(time_bucket(time_col, gap).alias("slice"))
    return slices.agg(
        *alias_columns(start=F.min(time_col), end=F.max(time_col), size=count("*"))
    )


def merge_slices_into_bursts(slices: DataFrame, gap: timedelta) -> DataFrame:
    """Merge adjacent slices and return the `start`, `end` and `size` of each burst.

    Slices are merged within each day first. Only a day's first and last burst can cross midnight,
    so the cross-day merge handles at most two rows per day.
    """
    day_window = Window.partitionBy("day").orderBy("start")
    daily_bursts = _merge_adjacent_intervals(
        slices.withColumn("day", to_utc_date("start")), day_window, gap, "day"
    )
    near_midnight = (to_utc_date(col("start") - gap) < col("day")) | (
        to_utc_date(col("end") + gap) > col("day")
    )
    overnight_bursts = _merge_adjacent_intervals(
        daily_bursts.filter(near_midnight), calendar_window("start"), gap
    )
    return daily_bursts.filter(~near_midnight).drop("day").unionByName(overnight_bursts)


def _merge_adjacent_intervals(
    intervals: DataFrame, window: WindowSpec, gap: timedelta, *group_cols: str
) -> DataFrame:
    return (
        intervals.withColumn("opens", col("start") > lag("end").over(window) + gap)
        .withColumn("burst", count_if("opens").over(window))
        .groupBy(*group_cols, "burst")
        .agg(*alias_columns(start=F.min("start"), end=F.max("end"), size=F.sum("size")))
        .drop("burst")
    )

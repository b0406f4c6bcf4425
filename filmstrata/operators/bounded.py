"""Helpers for results whose bounded size makes them safe to collect or process in one task."""

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df`, raising `ValueError` instead of truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}, but found more")
    return rows


def calendar_window(period_col: Column | str) -> WindowSpec:
    """Return an unpartitioned window for data aggregated to one row per day or week.

    It runs in a single task, whose size depends on the date range rather than the data volume.
    """
    return Window.orderBy(period_col)


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the earliest to the latest `date_col` in `df`."""
    date_range = df.agg(sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return date_range.select(explode("days").alias(date_col))

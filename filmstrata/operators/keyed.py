"""One row, or a few, per key.

Each task reduces its own rows before the shuffle, so a key with a third of all rows sends no more
per task than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, min_by, row_number, struct


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **totals: Column,
) -> DataFrame:
    """Each key's first row in ascending `order`, nulls first, plus aggregates over all its rows."""
    others = [name for name in rows.columns if name not in keys]
    first = min_by(struct(*others), struct(*order)).alias("_first")
    grouped = rows.groupBy(*keys).agg(
        first, *(total.alias(name) for name, total in totals.items())
    )
    return grouped.select(*keys, "_first.*", *totals).select(*rows.columns, *totals)


def latest_per_key(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Each key's row with the greatest `time`. Rows that tie must be copies of each other.

    Every column is its own aggregate, so columns that the caller never uses are not even read.
    """
    others = [name for name in rows.columns if name not in keys]
    latest = [expr(f"max_by(`{name}`, `{time}`) AS `{name}`") for name in others]
    return (
        rows.filter(col(time).isNotNull())
        .groupBy(*keys)
        .agg(*latest)
        .select(*rows.columns)
    )


def top_n_per_key(
    rows: DataFrame, key: str, order: Sequence[Column | str], count: int
) -> DataFrame:
    """Each key's first `count` rows in `order`, with their `position` from 1."""
    position = row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= count)

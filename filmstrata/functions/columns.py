"""Helpers for building column expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    from_json,
    greatest,
    least,
    lit,
    try_divide,
    try_element_at,
)


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column with its keyword name, for use in `select` and `agg`."""
    return [to_column(value).alias(name) for name, value in columns.items()]


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, e.g. for a count or sum with no matching rows."""
    return coalesce(value, lit(0))


def prevent_inlining(expr: Column) -> Column:
    """Stop the optimizer from inlining an expensive `withColumn` expression into later filters."""
    return explode(array(expr))


def map_lookup(
    key: Column | str, mapping: Mapping[str, object], value_type: str
) -> Column:
    """Look up `key` in a small mapping embedded in the plan as a literal; null if absent."""
    map_col = from_json(lit(json.dumps(mapping)), f"map<string, {value_type}>")
    return try_element_at(map_col, to_column(key))


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))


def clamped_mean(value: Column | str) -> Column:
    """Compute the mean clamped to the column's min and max, for use in comparisons.

    Summing identical doubles can accumulate floating-point error, leaving every value strictly
    above or below their mean. Clamping prevents this.
    """
    return clamp(avg(value), F.min(value), F.max(value))


def partial_mean_aggs(*names: str) -> list[Column]:
    """Build `<name>_sum` and `<name>_count` aggregates per column so means can be merged later."""
    return [
        agg
        for name in names
        for agg in (
            F.sum(name).alias(f"{name}_sum"),
            count(name).alias(f"{name}_count"),
        )
    ]


def merge_partial_means(name: str) -> Column:
    """Compute the overall mean from `partial_mean_aggs` output; null if there are no values."""
    return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))

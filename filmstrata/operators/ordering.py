"""Exact ranks and quantiles without sorting a whole group in one task.

Rows are counted per distinct value, and the distinct values are range-partitioned. Each partition
is sorted independently, so the group-wide cumulative sum only runs over the partition totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lit,
    when,
)

from filmstrata.functions.columns import alias_columns
from filmstrata.operators.joins import Lookup
from filmstrata.operators.ranges import with_range_bucket


def compute_cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return cumulative counts for each group and distinct non-null value of `value_col`.

    `ties` counts the rows with that value, `below` those with a smaller one, and `total` all rows
    in the group with a non-null value.
    """
    value_groups = df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col)
    counts = with_range_bucket(
        value_groups.agg(count("*").alias("ties")), *group_cols, value_col
    )
    group_window = Window.partitionBy(*group_cols)
    range_offsets = (
        counts.groupBy(*group_cols, "_range")
        .agg(F.sum("ties").alias("_size"))
        .withColumn(
            "_earlier",
            F.sum("_size").over(group_window.orderBy("_range")) - col("_size"),
        )
        .withColumn("total", F.sum("_size").over(group_window))
    )
    range_window = Window.partitionBy(*group_cols, "_range").orderBy(value_col)
    count_below = col("_earlier") + F.sum("ties").over(range_window) - col("ties")
    return counts.join(range_offsets, [*group_cols, "_range"]).select(
        *group_cols, value_col, "ties", count_below.alias("below"), "total"
    )


def with_descending_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    spread_by: Sequence[str]
) -> DataFrame:
    """Add `output_col` with the 1-based descending rank of `value_col` within each group.

    Ties share a rank and leave a gap, and nulls share the last rank. `group_cols` must not contain
    nulls, and `df` is read more than once.
    """
    keyed_df = df.withColumn("_value", coalesce(col(value_col), lit(float("-inf"))))
    count_above = col("total") - col("below") - col("ties")
    ranks = compute_cumulative_counts(keyed_df, group_cols, "_value").select(
        *group_cols, "_value", (count_above + 1).alias(output_col)
    )
    ranked_df = Lookup(ranks, [*group_cols, "_value"]).join(
        keyed_df, spread_by=spread_by
    )
    return ranked_df.select(*df.columns, output_col)


def with_rank_across_partitions(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    part: str
) -> DataFrame:
    """Add the same rank as `with_descending_rank` to rows already range-partitioned by `value_col`.

    Each partition is ranked locally, then offset using only partition sizes and boundary values.
    Ties may span any number of partitions, and the partition IDs in `part` need not be ordered.
    """
    keys = [*group_cols, part]
    sort_value = coalesce(col(value_col), lit(float("-inf")))
    local_rank = col("_rank")
    last_rank = col("_last_rank")
    offset = col("_earlier")
    partition_window = Window.partitionBy(*keys).orderBy(sort_value.desc())
    ranked_df = df.withColumn("_rank", F.rank().over(partition_window))
    bounds = alias_columns(
        _high=F.max(sort_value), _low=F.min(sort_value), _last_rank=F.max(local_rank)
    )
    partition_stats = ranked_df.groupBy(*keys).agg(count("*").alias("_size"), *bounds)
    group_window = Window.partitionBy(*group_cols).orderBy(
        desc("_high"), desc("_low"), part
    )
    continues_tie = lag("_low").over(group_window).eqNullSafe(col("_high"))
    previous_tie_rank = F.max("_new_tie").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partition_stats.withColumn(
            "_earlier", F.sum("_size").over(group_window) - col("_size")
        )
        .withColumn(
            "_new_tie", when(~continues_tie | (last_rank > 1), offset + last_rank)
        )
        .withColumn(
            "_first", when(continues_tie, previous_tie_rank).otherwise(offset + 1)
        )
    )
    rank = when(local_rank == 1, col("_first")).otherwise(offset + local_rank)
    return ranked_df.join(partition_offsets, keys).select(
        *df.columns, rank.alias(output_col)
    )


def with_mean_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    spread_by: Sequence[str]
) -> DataFrame:
    """Add the ascending rank of non-null `value_col` values; ties get their average rank."""
    rank = (col("below") + (col("ties") + 1) / 2).alias(output_col)
    ranks = compute_cumulative_counts(df, group_cols, value_col).select(
        *group_cols, value_col, rank
    )
    return Lookup(ranks, [*group_cols, value_col]).join(df, spread_by=spread_by)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles of `value_col`, one column per probability."""

    def value_at(position: Column) -> Column:
        contains_position = (col("below") <= position) & (
            position < col("below") + col("ties")
        )
        return F.max(when(contains_position, col(value_col)))

    def quantile(probability: float) -> Column:
        position = probability * (col("total") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return (
        compute_cumulative_counts(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            *(
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )

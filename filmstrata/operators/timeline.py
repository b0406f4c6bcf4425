"""Time-series operators over each key's history.

A window partitioned by the key alone would send all rows of a hot key to a single task. To avoid
this skew, the hot keys listed in `heavy` are split into range buckets. Rows are only sorted within
a bucket, and state is propagated between buckets through one summary row per bucket. The choice of
hot keys affects the query plan, never the result.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
)

from filmstrata.functions.columns import zero_if_null
from filmstrata.functions.times import epoch_micros, to_micros, time_bucket
from filmstrata.operators.joins import Lookup
from filmstrata.operators.ranges import with_range_bucket

# Below this row count, sorting a key in one task is faster than splitting it into buckets.
HOT_KEY_ROW_THRESHOLD = 50_000
_MAX_HOT_KEYS = 10_000


def heavy_keys(
    rows: DataFrame, key: str, min_rows: int = HOT_KEY_ROW_THRESHOLD
) -> list:
    """Return the hot keys. Any other key has fewer than `min_rows` rows or under 0.01% of all rows."""
    counts = rows.filter(col(key).isNotNull()).groupBy(key).count()
    top_keys = (
        counts.filter(col("count") >= min_rows)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return [row[key] for row in top_keys.collect()]


def asof_join(
    probes: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    *,
    heavy: Sequence,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join each probe row to the latest strictly earlier history row with the same key.

    History columns are prefixed with `previous_`. History rows with the same key and time must be
    exact duplicates. Probe rows need a non-null key and time, and the `spread_by` columns
    distinguish those that share both.
    """
    previous_cols = (
        col(name).alias(f"previous_{name}") for name in history.columns if name != key
    )
    facts = history.dropna(subset=time_col).select(
        key, time_col, struct(*previous_cols).alias("_fact")
    )
    is_hot = _is_hot_key(key, heavy)
    non_hot_joined = _merge_asof(
        probes.filter(~is_hot), facts.filter(~is_hot), [key], time_col
    )
    if not heavy:
        return non_hot_joined

    # Look up each distinct key and time once, however many probe rows share it.
    events = probes.select(key, time_col).unionByName(facts, allowMissingColumns=True)
    bucketed = with_range_bucket(events.filter(is_hot).distinct(), key, time_col)
    is_fact = col("_fact").isNotNull()
    # Seed each bucket with the last fact before it. The seed has a null time, so it sorts first.
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_facts = (
        bucketed.groupBy(key, "_range")
        .agg(max_by("_fact", when(is_fact, col(time_col))).alias("_fact"))
        .withColumn("_fact", last("_fact", ignorenulls=True).over(preceding_window))
    )
    hot_facts = bucketed.filter(is_fact).unionByName(
        seed_facts, allowMissingColumns=True
    )
    hot_probes = bucketed.filter(~is_fact).drop("_fact")
    matches = Lookup(
        _merge_asof(hot_probes, hot_facts, [key, "_range"], time_col).drop("_range"),
        [key, time_col],
    )
    return non_hot_joined.unionByName(
        matches.join(probes.filter(is_hot), spread_by=spread_by)
    )


def with_trailing_totals(
    points: DataFrame,
    key: str,
    time_col: str,
    value: str,
    lookback: timedelta,
    *,
    heavy: Sequence,
) -> DataFrame:
    """Add `trailing_sum` and `trailing_count` of `value` over the `lookback` window before each row.

    The window includes its start and excludes the current row. `points` must have one row per key
    and time, without nulls.

    Spark recomputes a sliding frame for every row, which is quadratic. Instead, time is divided
    into blocks of length `lookback`, and every row is replicated into the next block (`_echo`). A
    row's window is then covered by two running totals: the earlier rows in its block, and the
    replicas at or after its offset. Nothing is subtracted, so a large value that has left the
    window causes no residual floating-point error.
    """
    is_replica = col("_echo") == 1
    replicated = (
        points.withColumn(
            "_offset", pmod(epoch_micros(time_col), lit(to_micros(lookback)))
        )
        .withColumn("_block", time_bucket(time_col, lookback))
        .withColumn("_echo", explode(lit([0, 1])))
        .withColumns(
            {
                "_block": col("_block") + col("_echo"),
                "_own_sum": when(~is_replica, col(value)),
                "_own_count": 1 - col("_echo"),
                "_echo_sum": when(is_replica, col(value)),
                "_echo_count": col("_echo"),
            }
        )
    )
    is_hot = _is_hot_key(key, heavy)
    block_keys = [key, "_block"]
    totals = replicated.filter(~is_hot).withColumns(
        _bidirectional_totals(block_keys, "_offset", with_ties=True)
    )
    if heavy:
        bucketed = with_range_bucket(replicated.filter(is_hot), *block_keys, "_offset")
        bucket_keys = [*block_keys, "_range"]
        local_totals = _bidirectional_totals(bucket_keys, "_offset", with_ties=True)
        measure_cols = ("_own_sum", "_own_count", "_echo_sum", "_echo_count")
        cross_bucket_totals = (
            bucketed.groupBy(*bucket_keys)
            .agg(*(F.sum(name).alias(name) for name in measure_cols))
            .withColumns(_bidirectional_totals(block_keys, "_range", with_ties=False))
            .select(*bucket_keys, struct(*local_totals).alias("_elsewhere"))
        )
        combined_totals = {
            name: total + col("_elsewhere")[name]
            for name, total in local_totals.items()
        }
        joined = bucketed.join(cross_bucket_totals, bucket_keys).withColumns(
            combined_totals
        )
        totals = totals.unionByName(joined.select(*totals.columns))
    return totals.filter(~is_replica).select(
        *points.columns, "trailing_sum", "trailing_count"
    )


def build_validity_periods(
    points: DataFrame,
    key: str,
    time_col: str,
    tracked_cols: Sequence[str],
    *,
    heavy: Sequence,
) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which a key's `tracked_cols` are unchanged.

    Each row has `version_no` (starting at 1), `valid_from`, `valid_to` (null for the current
    period) and `point_count`. `points` must have one row per key and time.
    """
    states = points.select(key, time_col, struct(*tracked_cols).alias("_state"))
    is_hot = _is_hot_key(key, heavy)
    period_window = Window.partitionBy(key).orderBy("_piece")
    periods = _collapse_consecutive_states(
        states.filter(~is_hot), [key], time_col
    ).withColumns(
        {
            "version_no": col("_piece") + 1,
            "valid_to": lead("valid_from").over(period_window),
        }
    )
    if heavy:
        bucketed = with_range_bucket(states.filter(is_hot), key, time_col)
        hot_periods = _merge_periods_across_ranges(
            _collapse_consecutive_states(bucketed, [key, "_range"], time_col), key
        )
        periods = periods.drop("_piece").unionByName(hot_periods)
    return periods.select(
        key, "version_no", "_state.*", "valid_from", "valid_to", "point_count"
    )


def _is_hot_key(key: str, heavy: Sequence) -> Column:
    return col(key).isin(list(heavy))


def _merge_asof(
    probes: DataFrame, facts: DataFrame, partition_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Union probes with facts and forward-fill the latest earlier fact onto each probe row."""
    # Probes sort first on ties, so they never match a fact with the same timestamp.
    time_window = Window.partitionBy(*partition_cols).orderBy(
        time_col, desc_nulls_last("_is_probe")
    )
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        probes.withColumn("_is_probe", lit(True))
        .unionByName(facts, allowMissingColumns=True)
        .withColumn("_fact", last("_fact", ignorenulls=True).over(running_window))
        .filter("_is_probe")
        .select(*probes.columns, "_fact.*")
    )


def _bidirectional_totals(
    partition_cols: Sequence[str], place: str, *, with_ties: bool
) -> dict[str, Column]:
    """Sum the original rows before each `place` and the replicas after it (inclusive if `with_ties`)."""
    window = Window.partitionBy(*partition_cols)
    start = Window.unboundedPreceding
    preceding_window = window.orderBy(place).rangeBetween(start, -1)
    following_window = window.orderBy(desc(place)).rangeBetween(
        start, 0 if with_ties else -1
    )
    return {
        f"trailing_{measure}": zero_if_null(
            F.sum(f"_own_{measure}").over(preceding_window)
        )
        + zero_if_null(F.sum(f"_echo_{measure}").over(following_window))
        for measure in ("sum", "count")
    }


def _collapse_consecutive_states(
    states: DataFrame, partition_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Collapse consecutive rows with equal `_state` into periods, numbered per group from 0 as `_piece`."""
    time_window = Window.partitionBy(*partition_cols).orderBy(time_col)
    return (
        states.withColumn("_changed", lag("_state").over(time_window) != col("_state"))
        .withColumn("_piece", count_if("_changed").over(time_window))
        .groupBy(*partition_cols, "_piece", "_state")
        .agg(F.min(time_col).alias("valid_from"), count("*").alias("point_count"))
    )


def _merge_periods_across_ranges(partial_periods: DataFrame, key: str) -> DataFrame:
    """Number each key's periods across range buckets, merging those that span a bucket boundary."""
    bucket_window = Window.partitionBy(key).orderBy("_range")
    starts_new_period = ~lag("_closing").over(bucket_window).eqNullSafe(col("_opening"))
    version_offsets = (
        partial_periods.groupBy(key, "_range")
        .agg(
            min_by("_state", "_piece").alias("_opening"),
            max_by("_state", "_piece").alias("_closing"),
            F.max("_piece").alias("_changes"),
        )
        .withColumn("_started", col("_changes") + starts_new_period.cast("bigint"))
        .select(
            key,
            "_range",
            (F.sum("_started").over(bucket_window) - col("_changes")).alias("_base"),
        )
    )
    # Replicate each partial period to the previous version, whose `valid_to` comes from its start.
    is_original = col("_back") == 0
    return (
        partial_periods.join(version_offsets, [key, "_range"])
        .withColumn("_back", explode(lit([0, 1])))
        .withColumn("version_no", col("_base") + col("_piece") - col("_back"))
        .filter(col("version_no") > 0)
        .groupBy(key, "version_no")
        .agg(
            first(when(is_original, col("_state")), ignorenulls=True).alias("_state"),
            F.min(when(is_original, col("valid_from"))).alias("valid_from"),
            F.min(when(~is_original, col("valid_from"))).alias("valid_to"),
            F.sum(when(is_original, col("point_count"))).alias("point_count"),
        )
    )

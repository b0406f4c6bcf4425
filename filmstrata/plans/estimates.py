"""Approximate aggregations using fixed-size mergeable sketches to avoid shuffling all ids or values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from filmstrata.functions.columns import alias_columns, zero_if_null
from filmstrata.functions.genres import distinct_genres
from filmstrata.functions.times import to_utc_date, week_start
from filmstrata.operators.bounded import build_date_spine
from filmstrata.rules import WINDOW_DAYS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_FRACTION = 0.005

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# 2^14 registers take 8 KB and give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_popularity_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate popularity quantiles per genre. The count, minimum and maximum are exact."""
    estimates = percentile_approx(
        "popularity", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        snapshots.filter(col("popularity").isNotNull())
        .withColumn("genre", explode(distinct_genres()))
        .groupBy("genre")
        .agg(
            *alias_columns(
                value_count=count("*"),
                min_popularity=F.min("popularity"),
                max_popularity=F.max("popularity"),
            ),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_weekly_reach(snapshots: DataFrame) -> DataFrame:
    """Estimate the number of distinct movies listed per genre and week."""
    return (
        snapshots.withColumn("week_start", week_start())
        .withColumn("genre", explode(distinct_genres()))
        .groupBy("week_start", "genre")
        .agg(
            *alias_columns(
                row_count=count("*"),
                movie_estimate=hll_sketch_estimate(_movie_sketch()),
            )
        )
    )


def find_frequent_movies(
    silver: DataFrame, min_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return the movies that account for at least `min_fraction` of all rows.

    A frequent-items sketch with `m` counters has an error of at most `3.5 / m` of all rows. It is
    sized to keep that below `min_fraction / 8`, and the reporting threshold is `0.75 * min_fraction`.
    The result may include false positives, but only above `min_fraction / 2`.
    """
    top_k = math.ceil(2 / min_fraction)
    num_counters = math.ceil(28 / min_fraction)
    heavy_hitters = call_function(
        "approx_top_k", col("id"), lit(top_k), lit(num_counters)
    )
    return (
        silver.agg(*alias_columns(heaviest=heavy_hitters, total_rows=count("*")))
        .select(inline("heaviest").alias("id", "row_estimate"), "total_rows")
        .filter(col("row_estimate") >= 0.75 * min_fraction * col("total_rows"))
    )


def build_daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the movie ids listed on each day."""
    return snapshots.groupBy(to_utc_date().alias("ingestion_date")).agg(
        _movie_sketch().alias("sketch")
    )


def estimate_rolling_catalog_size(
    sketches: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct movies per day and rolling window using only `build_daily_sketches` output."""
    ingestion_date = col("ingestion_date")
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    window_estimates = (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add(ingestion_date, col("age")).alias("ingestion_date"))
        .agg(
            *alias_columns(
                days_with_data=count("*"),
                day_estimate=zero_if_null(F.max(daily_estimate)),
                window_estimate=hll_sketch_estimate(hll_union_agg("sketch")),
            )
        )
    )
    date_spine = build_date_spine(sketches, "ingestion_date")
    return date_spine.join(window_estimates, "ingestion_date", "left").fillna(0)


def _movie_sketch() -> Column:
    return hll_sketch_agg("id", _HLL_LG_CONFIG_K)

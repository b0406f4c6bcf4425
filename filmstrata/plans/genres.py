"""Genre time series and co-occurrence analyses.

Each analysis first aggregates the snapshots to one row per genre and day, week or combination, so
its windows and arrays scale with the date range rather than the data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    date_add,
    desc,
    element_at,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    rank,
    regr_r2,
    regr_slope,
    sequence,
    try_element_at,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType

from filmstrata.functions.columns import (
    partial_mean_aggs,
    merge_partial_means,
    alias_columns,
)
from filmstrata.functions.genres import distinct_genres, known_genres
from filmstrata.functions.times import week_start
from filmstrata.operators.keyed import latest_per_key
from filmstrata.plans.gold import (
    MIN_TREND_DAYS,
    compute_genre_daily_means,
    explode_snapshot_genres,
)
from filmstrata.rules import WINDOW_DAYS
from filmstrata.schemas import DATE, DOUBLE, struct
from filmstrata.workspace import materialize

LEVEL_WEIGHT = 0.3
GROWTH_WEIGHT = 0.1

_DAYS_PER_WEEK = 7
_SMOOTHED_SERIES_TYPE = ArrayType(
    struct(ingestion_date=DATE, observed=DOUBLE, smoothed=DOUBLE, growth=DOUBLE)
)


def compute_daily_popularity(snapshots: DataFrame) -> DataFrame:
    """Compute each genre's daily popularity and its 7-day moving average ending on that day."""
    genre_window = Window.partitionBy("genre").orderBy(unix_date("ingestion_date"))
    week_mean = avg("mean_popularity").over(
        genre_window.rangeBetween(1 - _DAYS_PER_WEEK, 0)
    )
    return (
        explode_snapshot_genres(snapshots)
        .groupBy("genre", "ingestion_date")
        .agg(
            *alias_columns(
                row_count=count("*"),
                movie_count=count_distinct("id"),
                mean_popularity=avg("popularity"),
            )
        )
        .withColumn("week_mean", week_mean)
    )


def fit_popularity_trend(snapshots: DataFrame) -> DataFrame:
    """Fit a least-squares line to each genre's daily popularity and report its R-squared."""
    day = unix_date("ingestion_date")
    level = col("mean_popularity")
    return (
        compute_genre_daily_means(snapshots.filter(col("popularity").isNotNull()))
        .groupBy("genre")
        .agg(
            *alias_columns(
                days_observed=count("*"),
                slope=regr_slope(level, day),
                mean_level=avg(level),
                r_squared=when(F.max(level) > F.min(level), regr_r2(level, day)),
            )
        )
        .filter(col("days_observed") >= MIN_TREND_DAYS)
    )


def smooth_popularity(
    snapshots: DataFrame,
    level_weight: float = LEVEL_WEIGHT,
    growth_weight: float = GROWTH_WEIGHT,
) -> DataFrame:
    """Apply Holt's linear smoothing to each genre's daily popularity and forecast one week ahead.

    On days with no observations, the level advances by the current growth estimate.
    """

    def build_state(day: Column, smoothed: Column, growth: Column) -> Column:
        observed = try_element_at("means", day)
        return F.struct(
            *alias_columns(
                ingestion_date=day, observed=observed, smoothed=smoothed, growth=growth
            )
        )

    def append_next_state(states: Column, day: Column) -> Column:
        previous = element_at(states, -1)
        forecast = previous["smoothed"] + previous["growth"]
        level = (
            level_weight * try_element_at("means", day) + (1 - level_weight) * forecast
        )
        smoothed = coalesce(level, forecast)
        growth = previous["growth"] + growth_weight * (smoothed - forecast)
        return concat(states, array(build_state(day, smoothed, growth)))

    points = collect_list(F.struct("ingestion_date", "mean_popularity"))
    series = (
        compute_genre_daily_means(snapshots.filter(col("popularity").isNotNull()))
        .groupBy("genre")
        .agg(
            map_from_entries(points).alias("means"),
            sequence(F.min("ingestion_date"), F.max("ingestion_date")).alias("days"),
        )
    )
    first_day = get("days", 0)
    initial = array(
        build_state(first_day, try_element_at("means", first_day), lit(0.0))
    )
    states = aggregate(
        array_remove("days", first_day),
        initial.cast(_SMOOTHED_SERIES_TYPE),
        append_next_state,
    )
    return series.select("genre", inline(states)).withColumn(
        "week_ahead", col("smoothed") + _DAYS_PER_WEEK * col("growth")
    )


def compute_weekly_share(snapshots: DataFrame) -> DataFrame:
    """Compute each genre's weekly share of movies, its rank, and its previous week's share."""
    weekly_movies = latest_per_key(
        snapshots.withColumn("week_start", week_start()),
        ["week_start", "id"],
        "ingestion_timestamp",
    )
    # Every movie is also counted under a null genre, which gives the week's total in the same pass.
    genres = array_append(
        coalesce(distinct_genres(), array()), lit(None).cast("string")
    )
    counts = (
        weekly_movies.withColumn("genre", explode(genres))
        .groupBy("week_start", "genre")
        .agg(count("*").alias("movie_count"))
    )
    week_window = Window.partitionBy("week_start")
    rank_window = week_window.orderBy(desc("movie_count"))
    genre_window = Window.partitionBy("genre").orderBy(unix_date("week_start"))
    previous_week_window = genre_window.rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
    return (
        counts.withColumn(
            "share", col("movie_count") / F.max("movie_count").over(week_window)
        )
        .filter(col("genre").isNotNull())
        .withColumn("week_rank", rank().over(rank_window).cast("bigint"))
        .withColumn("previous_share", F.max("share").over(previous_week_window))
    )


def compute_pair_performance(movies: DataFrame) -> DataFrame:
    """Compute movie count, lift, mean popularity and mean rating per co-occurring genre pair.

    Movies are pre-aggregated by genre list, so pairs are generated from the few distinct lists.
    """
    genre_lists = materialize(
        movies.groupBy(known_genres().alias("names"))
        .agg(
            count("*").alias("movies"), *partial_mean_aggs("popularity", "vote_average")
        )
        .filter(array_size("names") > 0)
    )
    exploded = genre_lists.withColumn("genre_a", explode("names"))
    genre_counts = exploded.groupBy("genre_a").agg(
        F.sum("movies").cast("double").alias("size_a")
    )
    total_movies = genre_lists.agg(F.sum("movies").cast("double")).scalar()
    means = {
        "mean_popularity": merge_partial_means("popularity"),
        "mean_rating": merge_partial_means("vote_average"),
    }
    lift = col("movie_count") * total_movies / (col("size_a") * col("size_b"))
    return (
        exploded.withColumn("genre_b", explode("names"))
        .filter(col("genre_a") < col("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(*alias_columns(movie_count=F.sum("movies"), **means))
        .join(genre_counts, "genre_a")
        .join(genre_counts.toDF("genre_b", "size_b"), "genre_b")
        .select("genre_a", "genre_b", "movie_count", lift.alias("lift"), *means)
    )


def compute_daily_totals(snapshots: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Compute partial aggregates by genre and day for later rollup. Supports streaming input."""
    return (
        explode_snapshot_genres(snapshots)
        .groupBy("genre", "ingestion_date", *extra_group_columns)
        .agg(
            *alias_columns(row_count=count("*"), max_popularity=F.max("popularity")),
            *partial_mean_aggs("popularity", "vote_average"),
        )
    )


def rolling_windows(totals: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Roll up `compute_daily_totals` output by genre over the `days` before each midnight."""
    window_ends = sequence(
        date_add("ingestion_date", 1), date_add("ingestion_date", days)
    )
    return (
        totals.withColumn(
            "window_end", explode(window_ends.cast("array<timestamp_ntz>"))
        )
        .groupBy("window_end", "genre")
        .agg(
            *alias_columns(
                row_count=F.sum("row_count"),
                mean_popularity=merge_partial_means("popularity"),
                max_popularity=F.max("max_popularity"),
                mean_rating=merge_partial_means("vote_average"),
            )
        )
    )

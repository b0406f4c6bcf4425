"""Streaks, churn and retention of movies on the popular list.

Rows are first reduced to one per movie and day or week, so each movie's window partition is bounded
by the date range regardless of polling frequency. No vote count filter is applied.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_element_at,
)

from filmstrata.functions.columns import alias_columns, zero_if_null
from filmstrata.functions.gates import has_ingestion_timestamp
from filmstrata.functions.times import to_utc_date, week_start
from filmstrata.operators.bounded import calendar_window


def compute_streaks(silver: DataFrame) -> DataFrame:
    """Compute each movie's streaks on the list. Days without any run do not break a streak."""
    # Gaps and islands: the day number minus the movie's row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("day"))
    return (
        _get_listed_days(silver)
        .withColumn("spell", col("day_no") - row_number)
        .groupBy("id", "spell")
        .agg(
            *alias_columns(
                first_day=F.min("day"),
                last_day=F.max("day"),
                days_listed=count("*"),
                best_page=F.min("best_page"),
                ongoing=bool_or("is_last_day"),
            )
        )
        .drop("spell")
    )


def compute_daily_churn(silver: DataFrame) -> DataFrame:
    """Count new, retained, returning and dropped movies between consecutive observed days."""
    gap = col("day_no") - lag("day_no").over(Window.partitionBy("id").orderBy("day"))
    counts = {
        "listed": count("*"),
        "debuts": count_if(isnull("gap")),
        "stayed": count_if(col("gap") == 1),
        "returned": count_if(col("gap") > 1),
    }
    daily_counts = (
        _get_listed_days(silver)
        .withColumn("gap", gap)
        .groupBy("day")
        .agg(*alias_columns(**counts))
    )
    day_window = calendar_window("day")
    return daily_counts.select(
        *alias_columns(ingestion_date="day", previous_date=lag("day").over(day_window)),
        *counts,
        zero_if_null(lag("listed").over(day_window) - col("stayed")).alias("dropped"),
    )


def compute_retention_cohorts(silver: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of movies first listed in the same week."""
    timestamped = silver.filter(has_ingestion_timestamp())
    cohort_counts = (
        timestamped.select("id", week_start().alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("id")))
        .groupBy("cohort_week", "week")
        .count()
        .groupBy("cohort_week")
        .agg(map_from_entries(collect_list(struct("week", "count"))).alias("listed"))
    )
    last_week = timestamped.agg(week_start(F.max("ingestion_timestamp"))).scalar()
    weeks = sequence("cohort_week", "last_week", expr("INTERVAL 7 DAYS"))
    size = col("listed")[col("cohort_week")]
    still_listed = try_element_at("listed", "week")
    return (
        cohort_counts.withColumn("last_week", last_week)
        .select("*", posexplode(weeks).alias("weeks_later", "week"))
        .select(
            "cohort_week",
            "weeks_later",
            *alias_columns(
                cohort_size=size,
                still_listed=zero_if_null(still_listed),
                retention=zero_if_null(still_listed) / size,
            ),
        )
    )


def _get_listed_days(silver: DataFrame) -> DataFrame:
    """Return one row per movie and listed `day`, with the day's index among all observed days."""
    dated = silver.filter(has_ingestion_timestamp()).withColumn("day", to_utc_date())
    day_window = calendar_window("day")
    calendar = (
        dated.select("day")
        .distinct()
        .withColumn("day_no", F.row_number().over(day_window))
        .withColumn("is_last_day", lead("day").over(day_window).isNull())
    )
    movie_days = dated.groupBy("id", "day").agg(F.min("source_page").alias("best_page"))
    # The calendar is safe to broadcast: 13 bytes per day, or about 0.5 MB per century.
    return movie_days.join(broadcast(calendar), "day")

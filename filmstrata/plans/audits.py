"""Audits of the stored Silver history against its quality rules, sources and ingestion schedule."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    greatest,
    hour,
    inline,
    isnull,
    lit,
    stack,
    struct,
    trim,
    try_divide,
    weekday,
    when,
)
from pyspark.sql.types import StructField

from filmstrata import schemas
from filmstrata.functions.columns import alias_columns, zero_if_null
from filmstrata.functions.gates import has_enough_votes, has_ingestion_timestamp
from filmstrata.functions.genres import genre_mentions
from filmstrata.functions.scores import audience_score
from filmstrata.functions.times import to_utc_date, epoch_micros, to_local_time
from filmstrata.operators.bounded import build_date_spine
from filmstrata.plans.cleaning import (
    filter_and_deduplicate_by_file,
    get_run_timestamps,
    with_parsed_timestamp,
)
from filmstrata.plans.snapshots import deduplicate_snapshots
from filmstrata.rules import (
    SCHEDULE_LOCAL_HOUR,
    SCHEDULE_WEEKDAYS,
    SCHEDULE_ZONE,
    UNKNOWN_GENRE,
)
from filmstrata.workspace import materialize

MAX_NULL_FRACTION = 0.05

_CELL_COLUMNS = ("column_name", "text", "real", "whole")
_METRIC_COLUMNS = ("popularity", "vote_average", "vote_count")


def profile_columns(
    df: DataFrame, max_null_fraction: float = MAX_NULL_FRACTION
) -> DataFrame:
    """Compute null, blank and exact distinct counts for every column in a single scan.

    Values are partially aggregated before the shuffle, so heavily skewed columns stay cheap.
    """
    stack_args = [expr for field in df.schema for expr in _to_typed_cell(field)]
    unpivoted = df.select(
        stack(lit(len(df.columns)), *stack_args).alias(*_CELL_COLUMNS)
    )
    value_counts = unpivoted.groupBy(*_CELL_COLUMNS).count()
    # Emit a row for every column even if the input is empty.
    column_names = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    is_null = isnull("text") & isnull("real") & isnull("whole")
    profile = (
        value_counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *alias_columns(
                row_count=zero_if_null(F.sum("count")),
                null_count=zero_if_null(F.sum(when(is_null, col("count")))),
                blank_count=zero_if_null(F.sum(when(trim("text") == "", col("count")))),
                distinct_count=count_if(~is_null),
            )
        )
    )
    null_fraction = zero_if_null(try_divide("null_count", "row_count"))
    return profile.select(
        "*",
        *alias_columns(
            null_share=null_fraction, passes=null_fraction <= max_null_fraction
        ),
    )


def _to_typed_cell(field: StructField) -> list[Column]:
    """Return a column's name and its value in the slot for its type, avoiding a cast to string."""
    value, null = col(field.name), lit(None)
    if field.dataType == schemas.STRING:
        return [lit(field.name), value, null, null]
    if field.dataType == schemas.DOUBLE:
        return [lit(field.name), null, value, null]
    if field.dataType in (schemas.DATE, schemas.TIMESTAMP):
        value = epoch_micros(value.cast(schemas.TIMESTAMP))
    return [lit(field.name), null, null, value.cast("bigint")]


def count_rule_violations(
    silver: DataFrame, genre_names: Mapping[int, str]
) -> DataFrame:
    """Count the rows and movies that violate each rule the load should have enforced."""
    allowed_genres = ["", UNKNOWN_GENRE, *genre_names.values()]
    row_rules = {
        "few_votes": ~has_enough_votes(),
        "no_stamp": ~has_ingestion_timestamp(),
        "wrong_date": ~col("ingestion_date").eqNullSafe(to_utc_date()),
        "wrong_audience_score": ~col("audience_score").eqNullSafe(audience_score()),
        "foreign_genre": exists(
            genre_mentions(), lambda genre: ~genre.isin(allowed_genres)
        ),
    }
    rule_names = [*row_rules, "replayed"]
    by_snapshot = silver.groupBy("id", "ingestion_timestamp").agg(
        *(count_if(is_violated).alias(rule) for rule, is_violated in row_rules.items()),
        greatest(count("ingestion_timestamp") - 1, lit(0)).alias("replayed"),
    )
    by_movie = by_snapshot.groupBy("id").agg(
        *(F.sum(rule).alias(rule) for rule in rule_names)
    )
    totals = (
        struct(
            *alias_columns(
                rule_name=lit(rule),
                row_count=zero_if_null(F.sum(rule)),
                movie_count=count_if(col(rule) > 0),
            )
        )
        for rule in rule_names
    )
    return by_movie.agg(array(*totals).alias("rules")).select(inline("rules"))


def reconcile_files(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Check that Silver contains the rows expected from each Bronze file, with matching metrics."""
    projected = records.select(
        *schemas.LINEAGE.names, "id", "title", "ingestion_timestamp", *_METRIC_COLUMNS
    )
    expected = with_parsed_timestamp(filter_and_deduplicate_by_file(projected))
    silver_for_runs = get_run_timestamps(with_parsed_timestamp(records)).narrow(silver)
    actual = deduplicate_snapshots(silver_for_runs, *_METRIC_COLUMNS).select(
        "id", "ingestion_timestamp", struct(*_METRIC_COLUMNS).alias("stored")
    )
    compared = expected.join(actual, ["id", "ingestion_timestamp"], "left").select(
        "source_file",
        "id",
        (col("stored") != struct(*_METRIC_COLUMNS)).alias("differs"),
    )
    counts = (
        compared.unionByName(records.select("source_file"), allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            *alias_columns(
                expected_rows=count("id"),
                found_rows=count("differs"),
                differing_rows=count_if("differs"),
            )
        )
    )
    status = (
        when(col("expected_rows") == 0, "empty")
        .when(col("found_rows") == 0, "not_loaded")
        .when(col("found_rows") < col("expected_rows"), "partial")
        .when(col("differing_rows") > 0, "differs")
        .otherwise("loaded")
    )
    return counts.withColumn("status", status)


def check_schedule_coverage(silver: DataFrame) -> DataFrame:
    """Report whether each scheduled fetch day had a run within the scheduled hour."""
    ingestion_ts = col("ingestion_timestamp")
    local_ts = to_local_time(ingestion_ts, SCHEDULE_ZONE)
    on_time_ts = when(hour(local_ts) == SCHEDULE_LOCAL_HOUR, ingestion_ts)
    is_scheduled = weekday("local_date").isin(*SCHEDULE_WEEKDAYS)
    localized = silver.filter(has_ingestion_timestamp()).withColumn(
        "local_date", to_utc_date(local_ts)
    )

    runs_by_day = (
        localized.select("local_date", ingestion_ts).distinct().groupBy("local_date")
    )
    run_counts = materialize(
        runs_by_day.agg(
            count("*").alias("run_count"),
            count(on_time_ts).alias("on_time_runs"),
            F.min(on_time_ts).alias("first_on_time"),
        )
    )
    scheduled_days = localized.filter(is_scheduled).groupBy("local_date")
    movie_counts = scheduled_days.agg(count_distinct("id").alias("movie_count"))
    return (
        build_date_spine(run_counts, "local_date")
        .filter(is_scheduled)
        .join(run_counts.join(movie_counts, "local_date"), "local_date", "left")
        .fillna(0)
        .select(
            "local_date", "run_count", "movie_count", "on_time_runs", "first_on_time"
        )
        .withColumn("missed", col("on_time_runs") == 0)
    )


def compute_daily_counts(silver: DataFrame, date_col: Column) -> DataFrame:
    """Count rows, movies and runs grouped by `date_col`, which is aliased to `partition_date`."""
    return silver.groupBy(date_col.alias("partition_date")).agg(
        *alias_columns(
            row_count=count("*"),
            movie_count=count_distinct("id"),
            run_count=count_distinct("ingestion_timestamp"),
        )
    )


def reconcile_compaction(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts before and after compaction, by UTC date of the ingestion timestamp."""
    after_counts = compute_daily_counts(after, to_utc_date()).withColumnRenamed(
        "row_count", "rows_after"
    )
    before_counts = before.groupBy(to_utc_date().alias("day")).agg(
        count("*").alias("rows_before")
    )
    return (
        before_counts.join(
            after_counts, col("day").eqNullSafe(col("partition_date")), "left"
        )
        .fillna(0)
        .select(
            col("day").alias("partition_date"),
            "rows_before",
            "rows_after",
            (col("rows_before") - col("rows_after")).alias("rows_removed"),
            "movie_count",
        )
    )


def trace_snapshot_origins(silver: DataFrame) -> DataFrame:
    """Return each timestamped snapshot with its number of stored copies and its `origin`.

    The origin is `bronze` if the snapshot has a recorded source file, or `silver` for imported history.
    """
    origin = when(count("source_file") > 0, "bronze").otherwise("silver")
    return (
        silver.filter(has_ingestion_timestamp())
        .groupBy("id", "ingestion_timestamp", "title", *_METRIC_COLUMNS)
        .agg(*alias_columns(copies=count("*"), origin=origin))
    )

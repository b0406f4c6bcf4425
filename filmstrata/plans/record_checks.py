"""Data quality checks for monitoring how each cleaning step affects incoming Bronze records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    when,
)

from filmstrata.functions.columns import alias_columns, zero_if_null
from filmstrata.functions.gates import has_enough_votes, has_text, passes_quality_gate
from filmstrata.functions.genres import genre_name, format_genre_names
from filmstrata.functions.scores import audience_score
from filmstrata.functions.times import to_utc_date, parse_release_date, parse_stamp
from filmstrata.operators.joins import Lookup

ALERT_PERCENT = 2


def resolve_genre_names(
    records: DataFrame, genre_names: Mapping[int, str]
) -> DataFrame:
    """Return each record's `genres` string and its count of unmapped genre ids."""
    unmapped = F.filter(
        "genre_ids", lambda genre_id: genre_name(genre_id, genre_names).isNull()
    )
    return records.select(
        "source_file",
        "line_no",
        "id",
        format_genre_names("genre_ids", genre_names).alias("genres"),
        zero_if_null(array_size(unmapped)).alias("unknown_count"),
    )


def find_unmapped_genres(
    records: DataFrame, genre_names: Mapping[int, str]
) -> DataFrame:
    """Return genre ids missing from `genre_names`, with occurrence, movie and file counts."""
    genre_id = col("genre_id")
    return (
        records.withColumn("genre_id", explode("genre_ids"))
        .filter(genre_id.isNotNull() & genre_name(genre_id, genre_names).isNull())
        .groupBy("genre_id")
        .agg(
            *alias_columns(
                mention_count=count("*"),
                movie_count=count_distinct("id"),
                file_count=count_distinct("source_file"),
                example_id=F.min("id"),
            )
        )
    )


def validate_dates(records: DataFrame) -> DataFrame:
    """Parse each record's dates as Silver would, and flag non-empty values that were rejected."""
    parsed = records.withColumns(
        {"_released": parse_release_date(), "_stamp": parse_stamp()}
    )
    return parsed.select(
        "source_file",
        "line_no",
        *alias_columns(
            release_date="_released",
            ingestion_timestamp="_stamp",
            ingestion_date=to_utc_date("_stamp"),
            release_rejected=has_text("release_date") & isnull("_released"),
            stamp_rejected=has_text("ingestion_timestamp") & isnull("_stamp"),
        ),
    )


def evaluate_quality_gate(records: DataFrame) -> DataFrame:
    """Label each record as `kept` or with the first quality rule it fails.

    The lookup holds only movies duplicated within a file, so it is normally small.
    """
    duplicates = (
        records.filter(passes_quality_gate())
        .groupBy("source_file", "id")
        .agg(*alias_columns(first_line_no=F.min("line_no"), copies=count("*")))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    joined = Lookup(duplicates, ["source_file", "id"]).join(
        records, "left", spread_by=["line_no"]
    )
    outcome = (
        when(~has_enough_votes(), "too_few_votes")
        .when(isnull("id"), "no_id")
        .when(isnull("title"), "no_title")
        .when(col("first_line_no") < col("line_no"), "duplicate")
        .otherwise("kept")
    )
    kept_line_no = when(outcome == "duplicate", col("first_line_no"))
    return joined.select(
        "source_file",
        "line_no",
        "id",
        *alias_columns(outcome=outcome, kept_line_no=kept_line_no),
    )


def compute_audience_score_distribution(records: DataFrame) -> DataFrame:
    """Compute the audience score distribution before any records are filtered out."""
    scores = records.groupBy(audience_score().alias("audience_score")).agg(
        *alias_columns(
            record_count=count("*"),
            unrated_count=count_if(isnull("vote_average")),
            trusted_count=count_if(has_enough_votes()),
        )
    )
    # A single-partition window is safe here because there are only 101 possible scores.
    running_window = Window.orderBy("audience_score")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("record_count")
    return scores.withColumn(
        "cumulative_share", total.over(running_window) / total.over(full_window)
    )


def compute_daily_quality(
    records: DataFrame, alert_percent: int = ALERT_PERCENT
) -> DataFrame:
    """Count missing values by ingestion date. Supports streaming input.

    `alert` is true when more than `alert_percent` of a day's records lack a required value.
    """
    is_incomplete = isnull("id") | isnull("title") | isnull("popularity")
    return records.groupBy(to_utc_date(parse_stamp()).alias("ingestion_date")).agg(
        *alias_columns(
            record_count=count("*"),
            no_id=count_if(isnull("id")),
            no_title=count_if(isnull("title")),
            no_popularity=count_if(isnull("popularity")),
            few_votes=count_if(~has_enough_votes()),
            passing=count_if(passes_quality_gate()),
            alert=count_if(is_incomplete) * 100 > count("*") * alert_percent,
        )
    )

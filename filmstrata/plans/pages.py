"""Parse stored API responses, assemble them into runs and build their Bronze files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    first,
    flatten,
    get,
    inline,
    isnull,
    lit,
    nullifzero,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from filmstrata import schemas
from filmstrata.functions.columns import alias_columns, zero_if_null
from filmstrata.functions.object_keys import date_partition_path
from filmstrata.functions.times import to_utc_date, format_iso_timestamp
from filmstrata.operators.json_objects import with_json_object
from filmstrata.rules import LISTING_SUFFIX, PAGES_PER_RUN

# Sentinel values in a run's `faults` for a valid page and for a page with no stored response.
NO_FAULT = "none"
NOT_FETCHED = "not_fetched"

_PAGE_NUMBERS = range(1, PAGES_PER_RUN + 1)
_MIN_HTTP_ERROR_STATUS = 400


def partition_pages_by_run(pages: DataFrame) -> DataFrame:
    """Return one response per required page, partitioned by run; missing pages have null fields.

    This is the only shuffle needed to write one file per run. Parsing after it skips duplicates
    and distributes the work even when the source has only a few large row groups.
    """
    response = struct("page_no", "http_status", "body")
    runs = pages.groupBy("run_at").agg(
        array(*_aggregates_by_page(response)).alias("slots")
    )
    return runs.select("run_at", inline("slots"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each response into its `fault` and, if valid, its `movies` array.

    A valid page with no results has an empty array.
    """
    is_error = col("http_status") >= _MIN_HTTP_ERROR_STATUS
    responses = pages.withColumn("body", when(~is_error, col("body")))
    fault = (
        when(isnull("http_status"), "timeout")
        .when(is_error, "http_error")
        .when(isnull("page"), "unreadable_body")
        .otherwise(NO_FAULT)
    )
    movies = when(col("page").isNotNull(), coalesce("page.results", array()))
    parsed = with_json_object(responses, "page", "body", schemas.PAGE_BODY)
    return parsed.select(
        "run_at", "page_no", *alias_columns(fault=fault, movies=movies)
    )


def assemble_runs(pages: DataFrame) -> DataFrame:
    """Return one row per run with its status and per-page `faults` and `movies` arrays.

    Each array has one element per page, so duplicate responses do not increase the row size.
    """
    faults = (
        coalesce(fault, lit(NOT_FETCHED)) for fault in _aggregates_by_page(col("fault"))
    )
    runs = (
        parse_pages(pages)
        .withColumn("size", array_size("movies").cast("bigint"))
        .groupBy("run_at")
        .agg(
            *alias_columns(
                faults=array(*faults),
                record_count=zero_if_null(sum(_aggregates_by_page(col("size")))),
                movies=array(*_aggregates_by_page(col("movies"))),
            )
        )
    )
    has_fault = transform("faults", lambda fault: fault != NO_FAULT)
    first_bad_page = nullifzero(array_position(has_fault, True)).cast("int")
    succeeded = first_bad_page.isNull()
    return runs.select(
        "run_at",
        *alias_columns(
            status=when(succeeded, "success").otherwise("failed"),
            first_bad_page=first_bad_page,
            pages_processed=coalesce(first_bad_page - 1, lit(PAGES_PER_RUN)),
            record_count="record_count",
            output_folder=when(succeeded, date_partition_path(to_utc_date("run_at"))),
        ),
        "faults",
        "movies",
    )


def summarize_runs(pages: DataFrame) -> DataFrame:
    """Return each run's status, pages processed, record count and output folder."""
    return assemble_runs(pages).drop("faults", "movies")


def count_daily_faults(pages: DataFrame) -> DataFrame:
    """Count failed required pages and affected runs by day and `cause`."""
    return (
        assemble_runs(pages)
        .withColumn("cause", explode(array_remove("faults", NO_FAULT)))
        .groupBy(to_utc_date("run_at").alias("run_date"), "cause")
        .agg(*alias_columns(page_count=count("*"), run_count=count_distinct("run_at")))
    )


def build_run_files(runs: DataFrame) -> DataFrame:
    """Replace each run's `movies` with its file `name` (null if it failed) and NDJSON `text`."""
    file_timestamp = translate("_stamp", ":.", "-_")
    name = concat("output_folder", lit("/data_"), file_timestamp, lit(LISTING_SUFFIX))
    text = array_join(flatten(transform("movies", _to_bronze_lines)), "\n")
    timestamped = runs.withColumn("_stamp", format_iso_timestamp("run_at"))
    return timestamped.withColumns({"name": name, "text": text}).drop(
        "movies", "_stamp"
    )


def with_movie_counts(runs: DataFrame) -> DataFrame:
    """Add each run's distinct movie count and the number of movies it lists more than once."""
    ids = col("_ids")
    duplicate_ids = F.filter(
        ids, lambda movie_id, index: movie_id == get(ids, index + 1)
    )
    counts = {
        "movie_count": array_size(array_distinct(ids)).cast("bigint"),
        "repeated_movies": array_size(array_distinct(duplicate_ids)).cast("bigint"),
    }
    sorted_ids = sort_array(array_compact(flatten("movies")["id"]))
    return runs.withColumn("_ids", sorted_ids).withColumns(counts).drop("_ids")


def _aggregates_by_page(value: Column) -> list[Column]:
    """Build one aggregate per page number that selects the page's first non-null `value`."""
    page_no = col("page_no")
    return [
        first(when(page_no == number, value), ignorenulls=True)
        for number in _PAGE_NUMBERS
    ]


def _to_bronze_lines(movies: Column, page_index: Column) -> Column:
    def to_json_line(movie: Column) -> Column:
        record = movie.withField("source_page", page_index + 1).withField(
            "ingestion_timestamp", concat("_stamp", lit("+00:00"))
        )
        return to_json(record, {"ignoreNullFields": "false"})

    return transform(movies, to_json_line)

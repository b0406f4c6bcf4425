"""Bronze-to-Silver transformations: quality filtering, deduplication and type conversion."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, when

from filmstrata import schemas
from filmstrata.functions.columns import prevent_inlining, alias_columns
from filmstrata.functions.gates import has_ingestion_timestamp, passes_quality_gate
from filmstrata.functions.genres import format_genre_names
from filmstrata.functions.object_keys import is_listing_file
from filmstrata.functions.scores import audience_score
from filmstrata.functions.times import to_utc_date, parse_release_date, parse_stamp
from filmstrata.operators.joins import Lookup
from filmstrata.operators.keyed import first_per_key
from filmstrata.plans.bronze import find_duplicate_files, parse_lines


def with_parsed_timestamp(records: DataFrame) -> DataFrame:
    """Parse the `ingestion_timestamp` of Bronze records as UTC. Invalid values become null."""
    return records.withColumn("ingestion_timestamp", prevent_inlining(parse_stamp()))


def get_run_timestamps(timestamped_records: DataFrame) -> Lookup:
    """Return the distinct ingestion timestamps of the runs that the records belong to."""
    timestamps = (
        timestamped_records.filter(has_ingestion_timestamp())
        .select("ingestion_timestamp")
        .distinct()
    )
    return Lookup(timestamps, ["ingestion_timestamp"])


def filter_and_deduplicate_by_file(records: DataFrame) -> DataFrame:
    """Apply the quality gate, then keep the first record per movie in each file.

    Filtering comes first, so an invalid record does not displace a later valid one.
    """
    return first_per_key(
        records.filter(passes_quality_gate()), ["id", "source_file"], ["line_no"]
    )


def filter_and_deduplicate_by_run(timestamped_records: DataFrame) -> DataFrame:
    """Apply the quality gate, then keep one record per movie and ingestion timestamp across files."""
    valid_records = timestamped_records.filter(
        passes_quality_gate() & has_ingestion_timestamp()
    )
    return first_per_key(
        valid_records, ["id", "ingestion_timestamp"], schemas.LINEAGE.names
    )


def to_silver(
    timestamped_records: DataFrame, genre_names: Mapping[int, str]
) -> DataFrame:
    """Convert records with parsed timestamps to the Silver schema, keeping the lineage columns."""
    derived_cols = {
        "release_date": parse_release_date(),
        "genres": format_genre_names("genre_ids", genre_names),
        "audience_score": audience_score(),
        "ingestion_date": to_utc_date(),
    }
    output_cols = schemas.SILVER.names + schemas.LINEAGE.names
    return timestamped_records.withColumns(derived_cols).select(*output_cols)


def parse_and_clean_lines(lines: DataFrame) -> DataFrame:
    """Parse, filter and deduplicate raw lines in a single pass.

    Returns the same records as `filter_and_deduplicate_by_file`. Each file's blank, malformed and
    invalid lines are collapsed into one extra row with a null `id`, whose `has_bad_line` flag
    indicates whether the file must be rejected.
    """
    records = parse_lines(lines).select(*schemas.LINEAGE.names, "record.*", "is_bad")
    candidates = records.withColumn("id", when(passes_quality_gate(), col("id")))
    deduplicated = first_per_key(
        candidates, ["id", "source_file"], ["line_no"], has_bad_line=bool_or("is_bad")
    )
    return deduplicated.drop("is_bad")


def summarize_file_outcomes(cleaned_records: DataFrame) -> DataFrame:
    """Compute each file's `status` and `records_processed` from `parse_and_clean_lines` output."""
    has_failed = bool_or("has_bad_line")
    valid_count = count("id")
    return cleaned_records.groupBy("source_file").agg(
        *alias_columns(
            status=when(has_failed, "failed")
            .when(valid_count > 0, "loaded")
            .otherwise("empty"),
            records_processed=when(has_failed, 0).otherwise(valid_count),
        )
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Return duplicate listing files that a load would re-ingest, with their `doubled_rows` counts."""
    listing_lines = lines.filter(is_listing_file("source_file"))
    duplicates = Lookup(find_duplicate_files(listing_lines), ["source_file"])
    outcomes = summarize_file_outcomes(
        parse_and_clean_lines(
            duplicates.join(listing_lines, "left_semi", spread_by=["line_no"])
        )
    )
    duplicate_row_counts = outcomes.filter(col("status") == "loaded").select(
        "source_file", col("records_processed").alias("doubled_rows")
    )
    return duplicates.table.join(duplicate_row_counts, "source_file")

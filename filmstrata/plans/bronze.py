"""Parsing and validation of raw lines from Bronze files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrays_zip,
    bit_xor,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    is_valid_utf8,
    isnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from filmstrata import schemas
from filmstrata.functions.columns import map_lookup, alias_columns
from filmstrata.operators.joins import Lookup
from filmstrata.operators.json_objects import with_json_members, with_json_object
from filmstrata.workspace import materialize

_MAX_WHITESPACE_CODE_POINT = 0x3000
_WHITESPACE_CHARS = "".join(
    filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
)

# The cheapest schema to parse with when only checking whether a line is a JSON object.
_MINIMAL_RECORD_SCHEMA = schemas.select_fields(schemas.BRONZE_RECORD, "id")

# Maps Spark's inferred types to JSON type names. All other types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def parse_lines(
    lines: DataFrame, schema: StructType = schemas.BRONZE_RECORD
) -> DataFrame:
    """Parse each line into `record`, which is null if the line is blank or malformed (`is_bad`).

    Surrounding whitespace and one trailing comma are allowed. The rest must be exactly one JSON object.
    """
    parsed = with_json_object(
        lines.withColumn("_text", _clean_json_text()), "record", "_text", schema
    )
    is_malformed = col("_text").isNotNull() & isnull("record")
    return parsed.withColumn("is_bad", is_malformed).drop("_text")


def find_failed_files(lines: DataFrame) -> Lookup:
    """Return the files containing a malformed line, with `bad_lines` and `good_lines` counts."""
    counts = (
        parse_lines(lines, _MINIMAL_RECORD_SCHEMA)
        .groupBy("source_file")
        .agg(*alias_columns(bad_lines=count_if("is_bad"), good_lines=count("record")))
    )
    return Lookup(counts.filter(col("bad_lines") > 0), ["source_file"])


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines that cause their file to be rejected."""
    return (
        parse_lines(lines, _MINIMAL_RECORD_SCHEMA)
        .filter("is_bad")
        .select(*lines.columns)
    )


def parse_records_excluding_failed_files(
    lines: DataFrame, failed_files: Lookup
) -> DataFrame:
    """Parse typed records, skipping `failed_files` entirely as none of their lines can be trusted."""
    return parse_valid_records(
        failed_files.join(lines, "left_anti", spread_by=["line_no"])
    )


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Return a typed record for every valid line. `lines` may be a streaming DataFrame."""
    parsed = parse_lines(lines).filter(col("record").isNotNull())
    return parsed.select("source_file", "line_no", "record.*")


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count the records and files in which each field occurs with each JSON type.

    A missing expected field is counted under the type `absent`. Records are first aggregated to
    the few distinct schemas in each file, so only those need to be exploded into fields.
    """
    schema_counts = (
        with_json_members(
            lines.withColumn("_text", _clean_json_text()), "members", "_text"
        )
        .filter(col("members").isNotNull())
        .groupBy(
            "source_file",
            map_keys("members").alias("keys"),
            transform(map_values("members"), _json_type).alias("json_type"),
        )
        .count()
    )
    expected_fields = schemas.BRONZE_RECORD.names
    return (
        schema_counts.withColumn(
            "field_name", array_union("keys", lit(expected_fields))
        )
        .select("source_file", "count", inline(arrays_zip("field_name", "json_type")))
        .fillna({"json_type": "absent"})
        .groupBy("field_name", "json_type")
        .agg(
            *alias_columns(
                record_count=F.sum("count"), file_count=count_distinct("source_file")
            )
        )
        .withColumn("expected", col("field_name").isin(expected_fields))
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return each duplicate file with its `original_file`, the first by name with the same lines.

    Files are compared by a 128-bit digest that XORs the hashes of their numbered lines. The
    aggregation is order-independent, so no file has to be collected into a single task.
    """
    digest_aggs = {
        f"digest_{seed}": bit_xor(xxhash64(lit(seed), "line_no", "line_text"))
        for seed in (1, 2)
    }
    file_digests = materialize(
        lines.groupBy("source_file").agg(
            *alias_columns(line_count=count("*"), **digest_aggs)
        )
    )
    originals = (
        file_digests.groupBy(*digest_aggs)
        .agg(*alias_columns(original_file=F.min("source_file"), copies=count("*")))
        .filter(col("copies") > 1)
    )
    return (
        Lookup(originals, list(digest_aggs))
        .join(file_digests, spread_by=["source_file"])
        .filter(col("source_file") != col("original_file"))
        .select("source_file", "original_file", "line_count")
    )


def _clean_json_text() -> Column:
    """Trim whitespace and one trailing comma. Return null if blank, or "" if not valid UTF-8."""
    line = col("line_text")
    trimmed = btrim(line, lit(_WHITESPACE_CHARS))
    # Trimming scans the whole line, so skip it in the common case where it is not needed.
    is_clean = line.startswith("{") & line.endswith("}")
    return (
        when(~is_valid_utf8(line), "")
        .when(is_clean, line)
        .when(trimmed != "", regexp_replace(trimmed, r",\z", ""))
    )


def _json_type(value: Column) -> Column:
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(map_lookup(spark_type, _JSON_TYPES, "string"), lit("number"))

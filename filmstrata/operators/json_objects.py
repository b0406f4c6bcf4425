"""Strict parsing of text that must be exactly one JSON object.

Spark's JSON readers stop after the first value and ignore trailing content. The text is therefore
parsed as the array `[text, sentinel]`, where the sentinel (`_seal`) holds a hash of the text. The
sentinel is the second element only if the text was one complete value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from filmstrata.functions.columns import prevent_inlining
from filmstrata.schemas import BIGINT, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, schema: StructType
) -> DataFrame:
    """Add `output_col`: `json_col` parsed with `schema`, or null unless it is one JSON object.

    Missing keys and values of the wrong type become null, and extra keys are dropped. The fast,
    typed parser cannot distinguish a type mismatch from malformed JSON, so the few records it
    rejects are parsed again as variants.
    """
    sentinel_schema = struct(schema, _seal=BIGINT).simpleString()
    typed_json = from_json(
        concat(lit('{"items":'), _wrap_with_sentinel(json_col), lit("}")),
        f"items array<{sentinel_schema}>, rejected string",
        _STRICT_JSON_OPTIONS,
    )
    payload = get("_typed.items", 0)
    sentinel = get("_typed.items", 1)
    is_valid = isnull("_typed.rejected") & (sentinel["_seal"] == xxhash64(json_col))
    fallback = _unwrap_if_valid(
        try_parse_json(_wrap_with_sentinel(json_col)), json_col, schema.simpleString()
    )
    value = when(is_valid, payload.dropFields("_seal")).otherwise(fallback)
    return (
        df.withColumn("_typed", typed_json)
        .withColumn(output_col, prevent_inlining(value))
        .drop("_typed")
    )


def with_json_members(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Add `output_col`: `json_col` as a map of variants, or null unless it is one JSON object."""
    members = _unwrap_if_valid(col("_parsed"), json_col, "map<string, variant>")
    parsed_df = df.withColumn("_parsed", try_parse_json(_wrap_with_sentinel(json_col)))
    return parsed_df.withColumn(output_col, prevent_inlining(members)).drop("_parsed")


def _wrap_with_sentinel(json_col: str) -> Column:
    checksum = xxhash64(json_col).cast("string")
    return concat(lit("["), json_col, lit(',{"_seal":'), checksum, lit("}]"))


def _unwrap_if_valid(parsed: Column, json_col: str, data_type: str) -> Column:
    is_valid = try_variant_get(parsed, "$[1]._seal", "bigint") == xxhash64(json_col)
    return when(is_valid, try_variant_get(parsed, "$[0]", data_type))

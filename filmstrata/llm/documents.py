"""Column expressions shared by the document operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\v\f\r"
MIN_DOC_ID = -(1 << 63)


def empty_if_null(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def doc_id_or_min() -> Column:
    """Return `doc_id`, or `MIN_DOC_ID` if it is null."""
    return coalesce(col("doc_id").cast("bigint"), lit(MIN_DOC_ID))


def row_key() -> Column:
    """Build a compact, non-null join key that distinguishes different texts with the same ID."""
    # Cast to the type the key has when read back from a table, to avoid a second shuffle on join.
    key = struct(col("doc_id"), xxhash64(empty_if_null()))
    return key.cast("struct<doc_id: bigint, text_hash: bigint>")


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, mod `num_folds`, is `fold`. False for null."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return remainder.eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

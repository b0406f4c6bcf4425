"""Expressions for tokenizing free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def distinct_words(text: Column | str) -> Column:
    """Extract all distinct lowercased words, in any Unicode script; an empty array for null."""
    lowercased = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0))

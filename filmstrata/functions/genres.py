"""Expressions to format genre ids as the comma-separated `genres` string and to split it."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    lit,
    map_from_arrays,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

from filmstrata.rules import UNKNOWN_GENRE


def genre_name(genre_id: Column, genre_names: Mapping[int, str]) -> Column:
    """Look up the name of a genre id; null if the id is unmapped."""
    ids = lit(list(genre_names)).cast("array<bigint>")
    labels = lit(list(genre_names.values())).cast("array<string>")
    return try_element_at(map_from_arrays(ids, labels), genre_id)


def format_genre_names(
    genre_ids: Column | str, genre_names: Mapping[int, str]
) -> Column:
    """Convert an array of genre ids to comma-separated names, preserving order.

    Unmapped ids and null arrays become `Unknown`. An empty array means the movie is known to have
    no genres, and produces an empty string.
    """
    unknown = lit(UNKNOWN_GENRE)
    labels = transform(
        genre_ids, lambda x: coalesce(genre_name(x, genre_names), unknown)
    )
    return coalesce(array_join(labels, ", "), unknown)


def genre_mentions(genres: Column | str = "genres") -> Column:
    """Split `genres` into an array, keeping duplicates. '' yields [''] and null yields null."""
    text = trim(genres)
    # Skip the regex for strings in the load job's output format, since it would double the cost.
    is_padded = text.contains(" ,") | text.contains(",  ")
    unpadded = replace(text, lit(", "), lit(","))
    return split(
        when(is_padded, regexp_replace(text, " *, *", ",")).otherwise(unpadded), ","
    )


def distinct_genres(genres: Column | str = "genres") -> Column:
    """Split `genres` into a deduplicated array."""
    return array_distinct(genre_mentions(genres))


def known_genres(genres: Column | str = "genres") -> Column:
    """Return sorted, distinct genres excluding '' and `Unknown`; an empty array for null."""
    valid_genres = array_except(genre_mentions(genres), lit(["", UNKNOWN_GENRE]))
    return coalesce(sort_array(valid_genres), array().cast("array<string>"))

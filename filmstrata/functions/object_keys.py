"""Expressions for the lake's object keys and their `year=/month=/day=` partition paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    try_url_decode,
)

from filmstrata.functions.columns import to_column
from filmstrata.rules import LISTING_PREFIX, LISTING_SUFFIX

DATE_PARTITION_PATTERN = r"year=\d{4}/month=\d{2}/day=\d{2}"


def decode_key(key: Column | str) -> Column:
    """URL-decode an object key from a creation notification, treating `+` as a space."""
    return try_url_decode(key)


def is_listing_file(key: Column | str, prefix: str = LISTING_PREFIX) -> Column:
    """Check whether a key refers to a Bronze listing file under `prefix` (case-sensitive)."""
    key = to_column(key)
    return key.isNotNull() & key.startswith(prefix) & key.endswith(LISTING_SUFFIX)


def date_partition_values(date_col: Column) -> dict[str, Column]:
    """Return the zero-padded `year`, `month` and `day` partition values for a date."""
    date_str = date_col.cast("string")
    return {
        "year": substring(date_str, 1, 4),
        "month": substring(date_str, 6, 2),
        "day": substring(date_str, 9, 2),
    }


def date_partition_path(date_col: Column) -> Column:
    """Format a date as a partition path, e.g. `year=2026/month=01/day=05`."""
    year, month, day_of_month = date_partition_values(date_col).values()
    return concat(lit("year="), year, lit("/month="), month, lit("/day="), day_of_month)


def folder_date(key: Column | str) -> Column:
    """Extract the first partition date from a key; null if missing or invalid."""
    partition = regexp_extract(key, f"/({DATE_PARTITION_PATTERN})/", 1)
    iso_date = regexp_replace(
        partition, r"^year=(?!0000)(\d+)/month=(\d+)/day=(\d+)", "$1-$2-$3"
    )
    return iso_date.try_cast("date")

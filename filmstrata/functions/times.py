"""UTC timestamp parsing and arithmetic, independent of the session time zone and locale.

Several Spark functions, such as `date_format` and `unix_micros`, convert `timestamp_ntz` values
through the session time zone, which shifts times that fall in a DST gap. These helpers avoid that.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    find_in_set,
    from_utc_timestamp,
    lit,
    lower,
    pmod,
    regexp_replace,
    regexp_substr,
    rpad,
    substring,
    timestamp_micros,
    trim,
    trunc,
    unix_micros,
    when,
)

from filmstrata.functions.columns import to_column

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)

_YEAR_PATTERN = r"(?!0000)(\d{4})"
_DATE_TIME_PATTERN = (
    rf"^{_YEAR_PATTERN}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}(?::\d{{2}}(?:\.\d+)?)?"
)
_UTC_TIME_PATTERN = rf"{_DATE_TIME_PATTERN}(?=(?:Z|\+00:00)?\z)"
_OFFSET_TIME_PATTERN = rf"{_DATE_TIME_PATTERN}[+-]\d{{2}}(?::?\d{{2}})?\z"
_NUMERIC_DATE_PATTERN = rf"^{_YEAR_PATTERN}([-/]?)(\d{{2}})\2(\d{{2}})\z"
_ENGLISH_DATE_PATTERN = rf"^[A-Za-z]{{3}} (\d{{1,2}}), {_YEAR_PATTERN}\z"
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return to_naive_utc(datetime.now(timezone.utc))


def utc_today() -> date:
    """Return the current UTC date."""
    return utc_now().date()


def timestamp_literal(dt: datetime) -> Column:
    """Build a UTC `timestamp_ntz` literal."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // _MICROSECOND


def epoch_micros(ts: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function(
        "div", to_column(ts) - timestamp_literal(_EPOCH), lit(_MICROSECOND)
    )


def to_utc_ntz(ts: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC `timestamp_ntz`."""
    return timestamp_literal(_EPOCH) + lit(_MICROSECOND) * unix_micros(ts)


def to_local_time(ts: Column | str, tz: str) -> Column:
    """Convert UTC to local time in `tz`, avoiding the per-row zone lookup of `convert_timezone`."""
    return to_utc_ntz(from_utc_timestamp(timestamp_micros(epoch_micros(ts)), tz))


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket of size `width` that contains `ts`."""
    ts_micros = epoch_micros(ts)
    width_micros = lit(to_micros(width))
    return call_function("div", ts_micros - pmod(ts_micros, width_micros), width_micros)


def to_utc_date(ts: Column | str = "ingestion_timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return to_column(ts).cast("date")


def week_start(ts: Column | str = "ingestion_timestamp") -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(to_utc_date(ts), "week")


def format_month(ts: Column | str) -> Column:
    """Format a timestamp or date as year and month, e.g. `2026-01`."""
    return substring(to_column(ts).cast("string"), 1, 7)


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with microseconds, e.g. `2026-01-05T19:30:00.000000`."""
    ts_str = to_column(ts).cast("string")
    fraction = rpad(substring(ts_str, 21, 6), 6, "0")
    date_part = substring(ts_str, 1, 10)
    time_part = substring(ts_str, 12, 8)
    return concat(date_part, lit("T"), time_part, lit("."), fraction)


def parse_stamp(text: Column | str = "ingestion_timestamp") -> Column:
    """Parse an ISO timestamp to UTC, assuming UTC if it has no offset; null if unparseable.

    Resolving an offset costs Spark more than the rest of the parse, so UTC suffixes are stripped.
    """
    text = trim(text)
    with_seconds = regexp_replace(text, r"^(.{16})(?!:)", "$1:00")
    return coalesce(
        regexp_substr(text, lit(_UTC_TIME_PATTERN)).try_cast("timestamp_ntz"),
        when(
            text.rlike(_OFFSET_TIME_PATTERN),
            to_utc_ntz(with_seconds.try_cast("timestamp")),
        ),
    )


def parse_release_date(text: Column | str = "release_date") -> Column:
    """Parse a release date; null if unparseable.

    Supports `2026-01-05`, `2026/01/05`, `20260105`, `Jan 5, 2026` and ISO timestamps.
    """
    text = trim(text)
    month = find_in_set(lower(substring(text, 1, 3)), lit(_MONTHS)).cast("string")
    numeric = regexp_replace(text, _NUMERIC_DATE_PATTERN, "$1-$3-$4")
    english = regexp_replace(
        text, _ENGLISH_DATE_PATTERN, concat(lit("$2-"), month, lit("-$1"))
    )
    date_str = when(text.rlike(_NUMERIC_DATE_PATTERN), numeric).when(
        text.rlike(_ENGLISH_DATE_PATTERN), english
    )
    return coalesce(date_str.try_cast("timestamp_ntz"), parse_stamp(text))

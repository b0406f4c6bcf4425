"""Unit tests for column expressions."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import lit

from filmstrata.functions import genres, object_keys, scores, times
from filmstrata.functions.columns import clamped_mean
from filmstrata.functions.text import distinct_words
from filmstrata.rules import STANDARD_GENRES
from tests.rows import make_df

# This local time does not exist in the session time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)


def assert_function_results(spark, data_type, function, cases):
    """Assert that `function` maps `value` to `expected` for each `(value, expected)` in `cases`."""
    df = make_df(spark, f"value {data_type}", [(value,) for value, _ in cases])
    assert [
        tuple(row) for row in df.select("value", function("value")).collect()
    ] == cases


def test_timestamps_are_normalized_to_utc(spark):
    cases = [
        ("2026-03-08T02:30:00", DST_GAP_TIMESTAMP),
        (" 2026-03-08T02:30:00Z ", DST_GAP_TIMESTAMP),
        ("2026-03-08 02:30", DST_GAP_TIMESTAMP),
        ("2026-03-08T02:30Z", DST_GAP_TIMESTAMP),
        ("2026-03-07T20:30:00-06:00", DST_GAP_TIMESTAMP),
        ("2026-03-08T08:00+0530", DST_GAP_TIMESTAMP),
        ("2026-03-08T04:30:00+02", DST_GAP_TIMESTAMP),
        (
            "2026-03-08T02:30:00.1234567+00:00",
            DST_GAP_TIMESTAMP.replace(microsecond=123456),
        ),
    ]
    assert_function_results(spark, "string", times.parse_stamp, cases)


def test_invalid_timestamps_parse_to_null(spark):
    invalid_values = [
        None,
        "",
        "now",
        "2026",
        "12:00",
        "2026-02-30T10:00:00",
        "2026-01-05T25:00:00",
    ]
    invalid_values += [
        "2026-01-05T10:00:00 CET",
        "2026-01-05T10:00:00+99:00",
        "0000-01-01T00:00:00",
    ]
    assert_function_results(
        spark, "string", times.parse_stamp, [(text, None) for text in invalid_values]
    )


def test_release_dates_parse_from_all_supported_formats(spark):
    valid_values = [
        "2026-01-05",
        " 2026/01/05",
        "20260105",
        "Jan 5, 2026",
        "JAN 05, 2026",
    ]
    invalid_values = [
        None,
        "",
        "soon",
        "2026",
        "0000-00-00",
        "2026-02-30",
        "20261301",
        "2026-01/05",
    ]
    invalid_values += ["Feb 30, 2026", "Foo 5, 2026"]
    cases = [(text, datetime(2026, 1, 5)) for text in valid_values]
    cases += [
        ("2026-03-08T02:30:00", DST_GAP_TIMESTAMP),
        ("Dec 28, 1895", datetime(1895, 12, 28)),
    ]
    cases += [(text, None) for text in invalid_values]
    assert_function_results(spark, "string", times.parse_release_date, cases)


def test_time_helpers_ignore_session_time_zone(spark):
    timestamp = times.timestamp_literal(
        datetime(2026, 3, 8, 3, 30, tzinfo=timezone(timedelta(hours=1)))
    )
    result_df = spark.range(1).select(
        timestamp,
        times.format_iso_timestamp(timestamp),
        times.week_start(timestamp),
        times.to_local_time(timestamp, "America/Mexico_City"),
        times.time_bucket(
            times.timestamp_literal(datetime(1969, 12, 31, 23, 59)), timedelta(hours=1)
        ),
    )
    assert tuple(result_df.first()) == (
        DST_GAP_TIMESTAMP,
        "2026-03-08T02:30:00.000000",
        date(2026, 3, 2),
        datetime(2026, 3, 7, 20, 30),
        -1,
    )


def test_rounding_uses_binary_value_not_decimal_representation(spark):
    cases = [(1.005, 1.0), (0.285, 0.28), (0.125, 0.13), (-0.125, -0.13), (1e20, 1e20)]
    assert_function_results(
        spark, "double", scores.round_to_cents, [*cases, (None, None)]
    )


def test_audience_score_truncates(spark):
    cases = [(7.8, 78), (7.89, 78), (8.5, 85), (10.0, 100), (None, 0)]
    assert_function_results(spark, "double", scores.audience_score, cases)


def test_empty_genre_list_is_not_formatted_as_unknown(spark):
    cases = [
        ([878, 28, 28], "Science Fiction, Action, Action"),
        ([5, None, 18], "Unknown, Unknown, Drama"),
        (None, "Unknown"),
        ([], ""),
    ]
    assert_function_results(
        spark,
        "array<long>",
        lambda ids: genres.format_genre_names(ids, STANDARD_GENRES),
        cases,
    )


def test_genre_parsing_splits_on_commas_and_trims_only_spaces(spark):
    cases = [
        ("War, Road Story, War", ["War", "Road Story", "War"]),
        (" War ,   Music,\tDrama,, ", ["War", "Music", "\tDrama", "", ""]),
        ("War, , Music", ["War", "", "Music"]),
        ("", [""]),
        (None, None),
    ]
    assert_function_results(spark, "string", genres.genre_mentions, cases)


def test_object_keys_are_url_decoded_once(spark):
    cases = [("day%3D05/a+b%2B%2541%C3%A9.json", "day=05/a b+%41é.json"), (None, None)]
    assert_function_results(spark, "string", object_keys.decode_key, cases)


def test_folder_date_uses_only_first_date_partition(spark):
    cases = [
        ("a/year=2024/month=02/day=29/b", date(2024, 2, 29)),
        ("a/year=2026/month=02/day=29/year=2026/month=03/day=01/b", None),
        ("a/year=2026/month=3/day=1/b", None),
        (None, None),
    ]
    assert_function_results(spark, "string", object_keys.folder_date, cases)


def test_distinct_words_tokenizes_long_unicode_text(spark):
    cases = [("Ab, " * 20_000 + "ÉTÉ ピデガ!", ["ab", "été", "ピデガ"]), (None, [])]
    assert_function_results(spark, "string", distinct_words, cases)


def test_clamped_mean_is_exact_for_identical_values(spark):
    assert spark.range(0, 3, 1, 1).agg(clamped_mean(lit(0.1))).first()[0] == 0.1

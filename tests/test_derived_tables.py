"""Test derived tables that are updated incrementally, without rescanning the full history."""

from datetime import date, datetime

from filmstrata.jobs import history_tables
from filmstrata.jobs.current_movies import CurrentMovies
from filmstrata.jobs.genre_totals import GenreTotals
from filmstrata.plans.estimates import estimate_rolling_catalog_size
from tests.comparing import assert_same_rows
from tests.rows import DAY, NOON, make_df, make_parsed_record, make_snapshot
from tests.stopping import parametrize_crash_points, run_until_crash


@parametrize_crash_points
def test_upsert_replaces_movie_only_with_newer_record(spark, tmp_path, stop_point):
    table = CurrentMovies(spark, str(tmp_path))
    table.start_from(
        make_df(spark, "silver_movies", [make_snapshot(id) for id in (1, 2, 3)])
    )
    timestamps_by_id = {1: NOON - DAY, 2: NOON, 3: NOON + DAY, 4: NOON}
    records = [
        make_parsed_record("a", id, id, timestamp, title="New")
        for id, timestamp in timestamps_by_id.items()
    ]
    records = make_df(spark, "bronze_records", records)

    run_until_crash(stop_point, lambda: table.merge(records))
    table.start_from(make_df(spark, "silver_movies", [make_snapshot(9)]))
    merged_df = table.merge(records).select("id", "title")
    assert_same_rows(merged_df, [(1, "Film 1"), (2, "Film 2"), (3, "New"), (4, "New")])
    assert_same_rows(table.merge(records).select("action").distinct(), [("unchanged",)])


@parametrize_crash_points
def test_genre_totals_merge_is_idempotent_and_accepts_late_data(
    spark, tmp_path, stop_point
):
    late_timestamp = NOON - 60 * DAY
    totals = GenreTotals(spark, str(tmp_path))
    totals.start_from(
        make_df(spark, "silver_movies", [make_snapshot(1, popularity=10.0)])
    )
    first_batch = [
        make_parsed_record("a", 1, 1, popularity=20.0),
        make_parsed_record("a", 2, 1, popularity=999.0),
    ]

    run_until_crash(
        stop_point, lambda: totals.merge(make_df(spark, "bronze_records", first_batch))
    )
    for _ in range(2):
        totals.merge(
            make_df(
                spark,
                "bronze_records",
                [*first_batch, make_parsed_record("b", 1, 1, late_timestamp)],
            )
        )
    expected = [
        ("Drama", NOON.date(), 1, 1, 15.0),
        ("Drama", late_timestamp.date(), 0, 1, 50.0),
    ]
    assert_same_rows(totals.read(), expected)


def test_refreshes_are_scheduled_on_mondays_and_fridays():
    friday = datetime(2026, 5, 29, 15)
    monday = datetime(2026, 6, 1, 15)
    assert history_tables.scheduled_refreshes(date(2026, 5, 26), monday.date()) == [
        friday,
        monday,
    ]
    assert history_tables.previous_refresh(monday) == friday


def test_backfill_overwrites_only_requested_refreshes(spark, tmp_path):
    def backfill(rows, refresh_times):
        silver_df = make_df(spark, "silver_movies", rows)
        return history_tables.backfill_genre_performance(
            silver_df, refresh_times, str(tmp_path)
        )

    unchanged_as_of = NOON
    cleared_as_of = NOON + DAY
    replaced_as_of = NOON + 2 * DAY
    backfill([make_snapshot(1)], [unchanged_as_of, cleared_as_of, replaced_as_of])
    result_df = backfill(
        [make_snapshot(1, replaced_as_of, genres="War")],
        [cleared_as_of, replaced_as_of],
    )
    assert_same_rows(
        result_df.select("as_of", "genre"),
        [(unchanged_as_of, "Drama"), (replaced_as_of, "War")],
    )


def test_daily_sketches_handle_late_and_duplicate_rows(spark, tmp_path):
    for rows in (
        [make_snapshot(1), make_snapshot(1, NOON + 3 * DAY)],
        [make_snapshot(1), make_snapshot(2)],
    ):
        silver_df = make_df(spark, "silver_movies", rows)
        sketches_df = history_tables.add_daily_sketches(silver_df, str(tmp_path))
    daily_counts = [(1, 2, 2), (1, 0, 2), (0, 0, 0), (1, 1, 1)]
    expected = [
        (NOON.date() + day_offset * DAY, *counts)
        for day_offset, counts in enumerate(daily_counts)
    ]
    assert_same_rows(estimate_rolling_catalog_size(sketches_df, days=2), expected)

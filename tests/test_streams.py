"""Streaming tests for out-of-order data, multiple micro-batches, restarts and batch replays."""

from itertools import count
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from filmstrata.queries.index import all_queries, all_sql
from filmstrata.session import SETTINGS
from filmstrata.sources.dataset import stream_table
from filmstrata.sources.gold_tables import MOVIE_RANKING, GoldTables
from filmstrata.sources.lake import Lake
from filmstrata.streaming import live_tables, loads, monitors
from filmstrata.streaming.pages import land_complete_runs
from filmstrata.streaming.runner import StreamRunner, get_stream_sink
from tests.awkward_dataset import generate_edge_case_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import (
    DAY,
    NOON,
    list_data_files,
    append_stream_file,
    key,
    make_json_line,
    make_movie,
    make_file_event,
    write_text_file,
    make_parsed_record,
    run,
)
from tests.stopping import SimulatedCrash

MINUTE = DAY / 1440

STREAMED_TABLES = {
    "stream_bronze_ingest": ["api_pages"],
    "silver_load_on_arrival": ["file_events"],
    "stream_bronze_to_gold": ["bronze_records"],
    "stream_latest_movie": ["silver_movies"],
    "stream_genre_rolling_window": ["silver_movies"],
    "stream_vote_threshold": ["bronze_records"],
    "stream_quality_monitor": ["bronze_records"],
    "stream_refresh_bursts": ["file_events"],
    "stream_unannounced_files": ["lake_objects", "file_events"],
    "stream_overexposure_alerts": ["bronze_records"],
}


def crash_before_commit():
    """Patch StreamRunner to fail after processing a micro-batch, before Spark commits it."""
    original_run = StreamRunner.run

    def run_and_crash(runner, stream, handle, *mode):
        def handle_and_crash(batch_df, batch_no):
            handle(batch_df, batch_no)
            raise SimulatedCrash("before the commit")

        original_run(runner, stream, handle_and_crash, *mode)

    return patch.object(StreamRunner, "run", run_and_crash)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a table and reads the table as a stream."""

    def append_and_stream(table_name, rows):
        append_stream_file(tmp_path / "input", table_name, rows)
        return stream_table(spark, str(tmp_path / "input"), table_name)

    return append_and_stream


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_results_are_independent_of_order_batching_and_restarts(
    spark, lake, monkeypatch, tmp_path, name
):
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    query = all_queries()[name]
    input_dir = tmp_path / "input"
    tables = generate_edge_case_tables()
    streamed_tables = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    for table, rows in tables.items():
        append_stream_file(input_dir, table, rows)
    chunk_counter = count()

    def process_next_chunk():
        chunk_index = next(chunk_counter)
        for table, rows in streamed_tables.items():
            append_stream_file(
                input_dir, table, Random(1).sample(rows, len(rows))[chunk_index::3]
            )
        return query(spark, str(input_dir))

    process_next_chunk()
    with crash_before_commit(), pytest.raises(
        StreamingQueryException, match="the commit"
    ):
        process_next_chunk()
    assert_matches_sql(process_next_chunk(), input_dir, all_sql()[name])


def test_stream_with_trigger_interval_waits_for_new_data(spark, tmp_path, arrive):
    seen_ids = []

    def handle_batch(batch_df, batch_no):
        seen_ids.extend(row.id for row in batch_df.collect())
        if batch_no:
            raise SimulatedCrash("seen enough")
        arrive("bronze_records", [make_parsed_record("b", id=2)])

    runner = StreamRunner(str(tmp_path / "progress"), "100 milliseconds")
    with pytest.raises(StreamingQueryException, match="seen enough"):
        runner.run(
            arrive("bronze_records", [make_parsed_record("a", id=1)]), handle_batch
        )
    assert seen_ids == [1, 2]
    assert not spark.streams.active


def test_pages_are_buffered_until_run_is_complete(lake, arrive):
    def land_pages(pages):
        return land_complete_runs(
            arrive("api_pages", pages), lake.bronze, *get_stream_sink(lake, "pages")
        )

    first_page, *remaining_pages = run(
        NOON, [make_movie(1), make_movie(2)], [make_movie(1)]
    )
    assert land_pages(remaining_pages).isEmpty()
    assert not list_data_files(lake.bronze.folder, ".json")
    land_pages([first_page])
    assert_same_rows(land_pages([first_page, *remaining_pages]), [(NOON, 3, 2, 1)])
    assert [row.id for row in lake.bronze.records().collect()] == [1, 2, 1]


def test_file_event_loads_file_once_and_requests_one_refresh(lake, arrive):
    # The truncated line is synthetic test data.
    files = {
        "a b": make_json_line(1),
        "weak": make_json_line(2, vote_count=1),
        "cut": make_json_line(3)[:9],
        "silent": make_json_line(4),
    }
    for name, text in {**files, "nil": ""}.items():
        write_text_file(lake.bronze.folder, f"{name}.json", text)
    events = [
        make_file_event(
            1,
            NOON,
            *map(key, ["cut", "a b", "weak", "nil", "gone"]),
            "other.json",
            None,
        )
    ]
    runner = StreamRunner(lake.checkpoint_path("notices"))
    for _ in range(2):
        report_df = loads.load_files_from_events(
            arrive("file_events", events), lake.bronze, lake, runner
        )

    expected = [
        (key("a b"), 2, "loaded", 1),
        (key("weak"), 2, "empty", 0),
        (key("nil"), 2, "empty", 0),
        (key("cut"), 2, "failed", 0),
        (key("gone"), 2, "missing", 0),
        ("other.json", 2, "ignored", 0),
    ]
    assert_same_rows(report_df, expected)
    assert not list_data_files(f"{runner.checkpoint}/state", "")
    (request,) = loads.get_refresh_requests_table(lake).read().collect()
    assert (request.source_file, request.records_processed) == (key("a b"), 1)
    assert lake.spark.read.parquet(request.output_path).count() == 1

    loads.process_refresh_requests(
        lake, StreamRunner(lake.checkpoint_path("requests")), NOON
    )
    assert_same_rows(lake.gold.read(MOVIE_RANKING).select("id"), [(1,)])


def test_failed_refresh_preserves_append_and_empty_batch_is_noop(lake, arrive):
    def ingest_records(*records):
        runner = StreamRunner(lake.checkpoint_path("records"))
        loads.ingest_bronze_records(
            arrive("bronze_records", records), lake, runner, NOON
        )

    with patch.object(GoldTables, "publish", side_effect=SimulatedCrash("no refresh")):
        with pytest.raises(StreamingQueryException, match="no refresh"):
            ingest_records(make_parsed_record("a", 1, 1))
    assert lake.silver.read().count() == 1

    ingest_records()
    assert lake.silver.read().count() == lake.gold.read(MOVIE_RANKING).count() == 1
    files_before = list_data_files(lake.root)
    ingest_records(make_parsed_record("b", 1, 2, vote_count=1))
    assert list_data_files(lake.root) == files_before


def test_late_notification_merges_two_bursts(lake, arrive):
    def track_bursts(*minute_offsets):
        events = [
            make_file_event(offset, NOON + offset * MINUTE, key("a"))
            for offset in minute_offsets
        ]
        return monitors.track_notification_bursts(
            arrive("file_events", events), *get_stream_sink(lake, "bursts")
        )

    assert track_bursts(0, 10).count() == 2
    assert_same_rows(track_bursts(5), [(NOON, NOON + 10 * MINUTE, 3)])


def test_late_record_retracts_threshold_crossing(lake, arrive, settings):
    settings(
        {name: value for name, value in SETTINGS.items() if "providerClass" in name}
    )

    def track_crossings(*records):
        stream = arrive("bronze_records", records)
        return live_tables.track_vote_thresholds(
            stream, *get_stream_sink(lake, "votes")
        )

    crossings_df = track_crossings(
        make_parsed_record("a", vote_count=99),
        make_parsed_record("b", at=NOON + DAY, vote_count=100),
    )
    assert_same_rows(crossings_df, [(1, NOON, NOON + DAY, 100)])
    assert track_crossings(
        make_parsed_record("c", at=NOON - DAY, vote_count=100)
    ).isEmpty()

"""Test incremental Gold updates across micro-batches against a full refresh from Silver."""

from datetime import datetime
from unittest.mock import patch

import pytest

from filmstrata.jobs.gold_refresh import read_window, refresh_gold
from filmstrata.jobs.silver_load import load_records
from filmstrata.sources.dataset import stream_table
from filmstrata.sources.gold_tables import GOLD_SCHEMAS, MOVIE_RANKING
from filmstrata.sources.lake import Lake
from filmstrata.streaming import live_gold
from filmstrata.streaming.loads import ingest_bronze_records
from filmstrata.streaming.runner import StreamRunner
from tests.awkward_dataset import generate_edge_case_tables
from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    NOON,
    list_data_files,
    append_stream_file,
    make_df,
    make_parsed_record,
    make_snapshot,
)

HOUR = DAY / 24


@pytest.fixture
def full_reads():
    with patch.object(live_gold, "read_window", wraps=read_window) as spy:
        yield spy


def assert_matches_full_refresh(lake, as_of):
    expected_gold = Lake.scratch(lake.spark).gold
    refresh_gold(lake.silver, expected_gold, as_of)
    for name in GOLD_SCHEMAS:
        assert_same_rows(
            lake.spark.table(lake.catalog.name_of(name)), expected_gold.read(name)
        )


def load(gold, lake, *records):
    records_df = make_df(lake.spark, "bronze_records", records)
    gold.refresh_after(lambda: load_records(records_df, lake.silver))


def test_stream_reads_lookback_window_only_on_first_batch(
    spark, lake, tmp_path, full_reads
):
    tables = generate_edge_case_tables()
    as_of = datetime(2026, 6, 1, 15, 20)
    lake.silver.start_from(make_df(spark, "silver_movies", tables["silver_movies"]))
    source_files = sorted({row["source_file"] for row in tables["bronze_records"]})
    for batch_index in range(3):
        rows = [
            row
            for row in tables["bronze_records"]
            if row["source_file"] in source_files[batch_index::3]
        ]
        append_stream_file(tmp_path, "bronze_records", rows)

    stream_df = stream_table(spark, str(tmp_path), "bronze_records", batch_bytes=1)
    ingest_bronze_records(
        stream_df, lake, StreamRunner(lake.checkpoint_path("records")), as_of
    )
    assert list_data_files(lake.checkpoint_path("records/commits"), "") == {
        "0",
        "1",
        "2",
    }
    assert full_reads.call_count == 1
    assert_matches_full_refresh(lake, as_of)


def test_rows_expire_as_lookback_window_advances(lake, full_reads):
    gold = live_gold.LiveGold(lake)
    start = NOON + 30 * DAY
    timestamps = {1: NOON, 2: NOON + HOUR * 0.99, 3: NOON + HOUR, 4: NOON + DAY}
    with patch.object(
        live_gold, "utc_now", side_effect=[start + HOUR / 2, start + HOUR * 1.5]
    ):
        load(
            gold,
            lake,
            *(
                make_parsed_record("a", id, id, ts, popularity=id)
                for id, ts in timestamps.items()
            )
        )
        assert lake.gold.read(MOVIE_RANKING).count() == 4
        load(gold, lake, make_parsed_record("b", 1, 5, NOON + DAY))
    assert full_reads.call_count == 1
    assert_matches_full_refresh(lake, start + HOUR)


def test_replaced_rows_and_external_writes_trigger_window_reload(
    spark, lake, full_reads
):
    gold = live_gold.LiveGold(lake, NOON)
    load(gold, lake, make_parsed_record("a", 9, 1, NOON + DAY))
    load(gold, lake, make_parsed_record("a", 2, 1, NOON))
    assert_matches_full_refresh(lake, NOON)

    lake.silver.append_history(make_df(spark, "silver_movies", [make_snapshot(2)]))
    load(gold, lake, make_parsed_record("b", 1, 3))
    assert full_reads.call_count == 3
    assert_matches_full_refresh(lake, NOON)

"""Tests that table writes are atomic and avoid unnecessary rewrites."""

from itertools import count
from types import SimpleNamespace

import pytest

from filmstrata.schemas import BIGINT, STRING, struct
from filmstrata.sources.keyed_table import KeyedTable
from filmstrata.sources.parquet import overwrite_table
from filmstrata.sources.table import Table
from filmstrata.workspace import run_concurrently, get_checkpoint_dir
from tests.comparing import assert_same_rows
from tests.rows import list_data_files, make_df, write_text_file
from tests.stopping import (
    SimulatedCrash,
    parametrize_crash_points,
    run_until_crash,
    stopping_at,
)

ITEM_SCHEMA = struct(id=BIGINT, name=STRING)
NOTE_SCHEMA = struct(note=STRING)

INITIAL_ROWS = [
    (1, "kept", "a"),
    (2, "replaced", "b"),
    (3, "emptied", "c"),
    (4, "replaced", None),
]
INCOMING_ROWS = [
    (5, "joins", "a"),
    (6, "new", "b"),
    (7, "opens", "d"),
    (8, "new", None),
]
EXPECTED_ROWS = INITIAL_ROWS[:1] + INCOMING_ROWS


def create_populated_table(spark, path):
    table = Table(spark, str(path), ITEM_SCHEMA, ["shelf"], NOTE_SCHEMA)
    table.append(make_df(spark, table.schema, INITIAL_ROWS))
    return table


def apply_replacement(table):
    stale_partitions = [
        partition for partition in table.partitions() if partition != "shelf=a"
    ]
    log_df = make_df(table.spark, NOTE_SCHEMA, [("changed",)])
    table.replace(
        stale_partitions, make_df(table.spark, table.schema, INCOMING_ROWS), log_df
    )


def test_replace_is_atomic_at_every_crash_point(spark, tmp_path):
    for crash_index in count():
        table, rename_counter = (
            create_populated_table(spark, tmp_path / str(crash_index)),
            count(),
        )
        try:
            with stopping_at(lambda _: next(rename_counter) == crash_index):
                apply_replacement(table)
            break
        except SimulatedCrash:
            expected_rows, expected_log = (
                (EXPECTED_ROWS, [("changed",)]) if crash_index else (INITIAL_ROWS, [])
            )
        assert_same_rows(table.read(), expected_rows)
        assert_same_rows(table.read_log(), expected_log)
        table.recover()
        assert_same_rows(
            spark.read.schema(table.schema).parquet(table.path), expected_rows
        )
        assert_same_rows(table.read_log(), expected_log)
    assert crash_index >= 5
    assert_same_rows(table.read(), EXPECTED_ROWS)
    assert not list((tmp_path / str(crash_index) / "_staged").iterdir())


def test_replace_preserves_files_in_other_partitions(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    files_before = list_data_files(tmp_path)
    version_before = table.version()
    apply_replacement(table)
    assert {
        name.split("/")[0] for name in files_before & list_data_files(tmp_path)
    } == {"shelf=a"}
    assert table.version() != version_before
    assert list_data_files(
        tmp_path / "_replaced" / table.version()
    ) == files_before - list_data_files(tmp_path)


def test_failed_computation_leaves_table_unchanged(spark, tmp_path):
    table = create_populated_table(spark, tmp_path)
    failing_df = table.read().filter("id < 3 OR raise_error('cannot compute')")
    with pytest.raises(Exception, match="cannot compute"):
        table.replace(table.partitions(), failing_df)
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_empty_append_is_noop(spark, tmp_path):
    table = Table(spark, str(tmp_path), ITEM_SCHEMA, ["shelf"])
    table.append(make_df(spark, table.schema, []))
    assert table.is_new()
    assert not list_data_files(tmp_path)


@parametrize_crash_points
def test_upsert_writes_only_incoming_rows(spark, tmp_path, stop_point):
    rows = [(id, "old") for id in range(400)]
    updates = [(id, None) for id in range(20)]
    table = KeyedTable(spark, str(tmp_path), ITEM_SCHEMA, ["id"])
    table.upsert(make_df(spark, ITEM_SCHEMA, rows))
    files_before = list_data_files(tmp_path)

    run_until_crash(
        stop_point,
        lambda: table.upsert(make_df(spark, ITEM_SCHEMA, updates), batch_no=7),
    )
    assert table.read().count() == len(rows)
    table.upsert(make_df(spark, ITEM_SCHEMA, updates), batch_no=7)
    assert_same_rows(table.read(), updates + rows[20:])
    assert files_before < list_data_files(tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == len(rows) + len(updates)


def test_small_batches_are_compacted_without_rewriting_large_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ITEM_SCHEMA, ["id"], max_batches=3)
    expected = {id: f"old {id}" for id in range(5000)}
    table.upsert(make_df(spark, ITEM_SCHEMA, list(expected.items())))
    files_before = list_data_files(tmp_path)
    for batch_no in range(8, 13):
        expected[batch_no % 3] = f"new {batch_no}"
        table.upsert(
            make_df(spark, ITEM_SCHEMA, [(batch_no % 3, f"new {batch_no}")]), batch_no
        )
    assert_same_rows(table.read(), expected.items())
    assert (
        files_before < list_data_files(tmp_path) and len(list_data_files(tmp_path)) <= 3
    )


def test_overwrite_only_replaces_previous_version_of_same_table(spark, tmp_path):
    for rows in ([(1, "old")], [(2, "new")]):
        assert_same_rows(
            overwrite_table(make_df(spark, ITEM_SCHEMA, rows), str(tmp_path / "items")),
            rows,
        )
    write_text_file(tmp_path, "papers/notes.txt", "keep this")
    files_before = list_data_files(tmp_path, "")
    for name in ("items", "papers", "papers/notes.txt", ""):
        with pytest.raises(FileExistsError):
            overwrite_table(make_df(spark, NOTE_SCHEMA, []), str(tmp_path / name))
    assert list_data_files(tmp_path, "") == files_before


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: row_counts.append(spark.range(5).count())]
        )
    assert row_counts == [5]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

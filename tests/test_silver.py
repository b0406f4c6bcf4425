"""Tests for Silver table loading and maintenance. The malformed lines are synthetic."""

from datetime import date, datetime, timezone
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filmstrata import schemas
from filmstrata.jobs.silver_load import append_new_snapshots, load_files, load_records
from filmstrata.jobs.silver_upkeep import (
    import_mixed_schema_files,
    compact,
    reprocess_runs,
)
from filmstrata.sources.silver_table import SilverTable, partition_date_column
from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    NOON,
    list_data_files,
    make_df,
    key,
    make_json_line,
    write_text_file,
    make_parsed_record,
    make_snapshot,
)
from tests.stopping import parametrize_crash_points, run_until_crash

LOAD_DAY = date(2026, 6, 3)


def load(lake, **files):
    for name, text in files.items():
        write_text_file(lake.bronze.folder, f"{name}.json", text)
    return load_files(lake.bronze, lake.silver, load_day=LOAD_DAY).report


def store(lake, *snapshots):
    lake.silver.append_history(make_df(lake.spark, "silver_movies", snapshots))


def read_silver(lake, *columns):
    return lake.silver.read().select(*columns)


def list_partition_files(lake, timestamp):
    return list_data_files(lake.silver.folder_of(timestamp.date()))


def test_load_cleans_filters_and_reports_every_file(lake):
    valid_lines = [
        make_json_line(1, vote_count=99),
        make_json_line(1),
        make_json_line(1, title="Again"),
        make_json_line(2, title=None),
    ]
    report_df = load(
        lake,
        sound=",\n\n".join(valid_lines),
        weak=make_json_line(None),
        broken=make_json_line(3) + "\n]",
        nil="",
    )

    partition_path = f"{lake.root}/2silver/movies/year=2026/month=06/day=03/"
    expected = [
        (key("sound"), "loaded", 1, partition_path),
        (key("weak"), "empty", 0, None),
        (key("nil"), "empty", 0, None),
        (key("broken"), "failed", 0, None),
    ]
    assert_same_rows(report_df, expected)
    assert_same_rows(lake.silver.read_log().drop("revision"), expected)
    written_df = lake.spark.read.parquet(partition_path).select(*schemas.SILVER.names)
    assert_same_rows(
        written_df, make_df(lake.spark, "silver_movies", [make_snapshot(1)])
    )


def test_load_writes_no_rows_when_all_are_filtered_out(lake):
    load(lake, weak=make_json_line(vote_count=10), blank="\n \n")
    assert lake.silver.is_new()
    assert not list_data_files(lake.silver.path)


@parametrize_crash_points
def test_load_appends_each_file_once_after_crash(lake, stop_point):
    run_until_crash(stop_point, lambda: load(lake, a=make_json_line(1)))
    load(lake, b=make_json_line(1))
    assert_same_rows(read_silver(lake, "source_file"), [(key("a"),), (key("b"),)])
    assert load(lake).isEmpty()


def test_malformed_or_empty_file_is_logged_once_and_retried_when_modified(lake):
    load(lake, a=make_json_line(1), b=make_json_line(2)[:-9], c="")
    assert load(lake).isEmpty()
    report_df = load(
        lake, a=make_json_line(9), b=make_json_line(2), c=make_json_line(3)
    ).select("source_file", "status")
    assert_same_rows(report_df, [(key("b"), "loaded"), (key("c"), "loaded")])
    assert_same_rows(read_silver(lake, "id"), [(1,), (2,), (3,)])

    compact(lake.silver)
    assert lake.silver.read_log().count() == 5
    assert len(list_data_files(f"{lake.silver.path}/_log/entries")) == 1


def test_future_dated_row_is_partitioned_by_load_date_and_found_by_timestamp(
    spark, lake
):
    future_timestamp = datetime(2026, 9, 1, 5)
    report = load(
        lake, a=f"{make_json_line(1)}\n{make_json_line(2, future_timestamp)}"
    ).first()
    assert report.output_path == lake.silver.folder_of(LOAD_DAY)
    assert (
        spark.read.parquet(report.output_path).count() == report.records_processed == 2
    )
    assert_same_rows(
        lake.silver.read_since(future_timestamp.date()).select("id"), [(2,)]
    )


def test_initial_history_is_partitioned_by_ingestion_date(spark, lake):
    rows = [make_snapshot(1), make_snapshot(1, NOON + DAY), make_snapshot(1, None)]
    lake.silver.start_from(make_df(spark, "silver_movies", rows))
    assert_same_rows(
        read_silver(lake, partition_date_column()),
        [(row["ingestion_date"],) for row in rows],
    )


def test_late_arriving_earlier_line_replaces_stored_duplicate(spark, lake):
    batches = [
        [make_parsed_record("a", 5, 1), make_parsed_record("a", 6, 2)],
        [
            make_parsed_record("a", 2, 1),
            make_parsed_record("a", 9, 2),
            make_parsed_record("b", 7, 1),
        ],
    ]
    for day_offset, batch in enumerate(batches):
        batch_df = make_df(spark, "bronze_records", batch)
        load_records(batch_df, lake.silver, load_day=LOAD_DAY + day_offset * DAY)
    expected = [(key("a"), 2, 1), (key("a"), 6, 2), (key("b"), 7, 1)]
    assert_same_rows(read_silver(lake, "source_file", "line_no", "id"), expected)


@parametrize_crash_points
def test_resent_snapshots_are_appended_once(spark, lake, tmp_path, stop_point):
    store(lake, make_snapshot(1, title="Stored"))
    files_before = list_data_files(lake.silver.path)
    quarantine_path = str(tmp_path / "set_aside")
    records = [
        make_parsed_record("a", 1, 1),
        make_parsed_record("b", 1, 2),
        make_parsed_record("a", 2, 2, title="First"),
    ]
    records = make_df(
        spark, "bronze_records", [*records, make_parsed_record("a", 3, 3, "never")]
    )
    append = partial(append_new_snapshots, records, lake.silver, quarantine_path)

    run_until_crash(stop_point, append)
    append()
    assert append().isEmpty()
    assert_same_rows(read_silver(lake, "id", "title"), [(1, "Stored"), (2, "First")])
    assert_same_rows(spark.read.parquet(quarantine_path).select("id"), [(3,)])
    assert files_before < list_data_files(lake.silver.path)


@parametrize_crash_points
def test_reprocessing_fully_replaces_only_affected_runs(spark, lake, stop_point):
    evening, next_day = NOON + DAY / 4, NOON + DAY
    store(
        lake,
        make_snapshot(1),
        make_snapshot(3, evening),
        make_snapshot(3, evening),
        make_snapshot(4, next_day),
    )
    late_rows = [make_snapshot(2), make_snapshot(5, None), make_snapshot(6, NOON - DAY)]
    lake.silver.append_load(make_df(spark, "silver_movies", late_rows), LOAD_DAY)
    unaffected_files = list_partition_files(lake, next_day)
    records = [
        make_parsed_record("a", 1, 1, title="Anew"),
        make_parsed_record("b", 1, 6, NOON - DAY, vote_count=1),
    ]
    reprocess = partial(
        reprocess_runs, make_df(spark, "bronze_records", records), lake.silver
    )

    run_until_crash(stop_point, reprocess)
    reprocess()
    expected = [(1, "Anew"), (3, "Film 3"), (3, "Film 3"), (4, "Film 4"), (5, "Film 5")]
    assert_same_rows(read_silver(lake, "id", "title"), expected)
    assert list_partition_files(lake, next_day) == unaffected_files


@parametrize_crash_points
def test_compaction_deduplicates_into_one_file_per_ingestion_date(
    spark, lake, stop_point
):
    rows = [
        make_snapshot(1),
        make_snapshot(2, vote_count=3),
        make_snapshot(1, NOON + DAY),
    ]
    rows += [make_snapshot(1, None), make_snapshot(1, None, popularity=None)]
    store(lake, *rows)
    lake.silver.append_load(make_df(spark, "silver_movies", rows), LOAD_DAY)

    run_until_crash(stop_point, lambda: compact(lake.silver))
    compact(lake.silver)
    assert_same_rows(
        read_silver(lake, *schemas.SILVER.names), make_df(spark, "silver_movies", rows)
    )
    assert_same_rows(
        read_silver(lake, partition_date_column()),
        [(row["ingestion_date"],) for row in rows],
    )
    assert len(list_partition_files(lake, NOON)) == 1


def test_compaction_since_date_skips_earlier_partitions(spark, lake):
    store(
        lake,
        make_snapshot(1, NOON - DAY),
        make_snapshot(1, NOON - DAY),
        make_snapshot(2),
        make_snapshot(2),
    )
    lake.silver.append_load(
        make_df(spark, "silver_movies", [make_snapshot(3, NOON - DAY)]), LOAD_DAY
    )
    previous_day_files = list_partition_files(lake, NOON - DAY)
    compact(lake.silver, since=NOON.date())
    assert_same_rows(read_silver(lake, "id"), [(1,), (1,), (2,), (3,)])
    assert list_partition_files(lake, NOON - DAY) == previous_day_files


def test_import_conforms_mixed_schemas_to_silver_schema(lake, settings, tmp_path):
    settings({"spark.sql.legacy.parquet.nanosAsLong": "true"})
    timestamp = datetime(2026, 3, 8, 2, 30)
    source_dir = tmp_path / "old files"
    schema_variants = [
        {
            "id": [1],
            "vote_count": [150.0],
            "source_page": [3.0],
            "overview": pa.nulls(1),
        },
        {
            "id": pa.array([2], pa.int32()),
            "ingestion_timestamp": [timestamp.replace(tzinfo=timezone.utc)],
        },
        {
            "vote_count": [250],
            "id": [3],
            "ingestion_timestamp": [timestamp],
            "poster": ["made up"],
        },
        {
            "id": [4],
            "ingestion_timestamp": pa.array([timestamp], pa.timestamp("ms", "UTC")),
        },
        {
            "id": [5],
            "ingestion_timestamp": pa.array([timestamp], pa.timestamp("ns", "UTC")),
        },
    ]
    source_dir.mkdir()
    for index, columns in enumerate(schema_variants):
        pq.write_table(pa.table(columns), source_dir / f"{index}.parquet")

    for _ in range(2):
        imported_df = import_mixed_schema_files(
            str(source_dir), lake.silver, lake.catalog
        )
    assert imported_df.schema == schemas.SILVER
    assert_same_rows(
        imported_df.select("id", "vote_count", "source_page", "ingestion_timestamp"),
        [
            (1, 150, 3, None),
            (3, 250, None, timestamp),
            *((id, None, None, timestamp) for id in (2, 4, 5)),
        ],
    )


def test_repeated_import_loads_only_new_files(lake, tmp_path):
    def write_and_import(files):
        for name, id in files.items():
            path = tmp_path / "theirs" / f"{name}.parquet"
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(pa.table({"id": [id]}), path)
        return import_mixed_schema_files(
            str(tmp_path / "theirs"), lake.silver, lake.catalog
        ).select("id")

    write_and_import({"[may] 1/a": 1, "[may] 1/b": 2, "[may] 1/late/c": 3.0})
    assert_same_rows(
        write_and_import({"[may] 1/{d}": 4, "june/e": 5}), [(id,) for id in range(1, 6)]
    )


def test_load_rejects_table_with_unpartitioned_files(spark, lake):
    make_df(spark, "silver_movies", [make_snapshot(1)]).write.parquet(lake.silver.path)
    with pytest.raises(ValueError, match="adopt"):
        load(lake, a=make_json_line(2))
    assert_same_rows(read_silver(lake, "id"), [(1,)])


def test_externally_written_partitions_count_as_existing_table(spark, lake):
    df = make_df(spark, "silver_movies", [make_snapshot(1)])
    df.write.parquet(lake.silver.folder_of(NOON))
    lake.silver.start_from(df)
    load(lake, a=make_json_line(2))
    assert_same_rows(read_silver(lake, "id"), [(1,), (2,)])


def test_catalog_sync_discovers_new_partitions(spark, lake):
    store(lake, make_snapshot(1), make_snapshot(2, None))
    lake.catalog.sync_silver(lake.silver)
    store(lake, make_snapshot(3, NOON + DAY))
    assert spark.table(lake.catalog.name_of("silver_movies")).count() == 2
    for _ in range(2):
        assert lake.catalog.sync_silver(lake.silver).count() == 3


def test_catalog_rejects_same_table_name_at_different_location(spark, lake, tmp_path):
    lake.catalog.sync_silver(lake.silver)
    with pytest.raises(ValueError, match="is registered at"):
        lake.catalog.sync_silver(SilverTable(spark, str(tmp_path / "other")))

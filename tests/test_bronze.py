"""Test ingesting API pages into Bronze files and reading them. Malformed input is synthetic."""

import json
from datetime import datetime

import pytest

from filmstrata import schemas
from filmstrata.jobs.bronze_triage import quarantine_files, read_records
from filmstrata.jobs.ingest import ingest_pages
from filmstrata.plans.bronze import parse_lines
from filmstrata.plans.bucket import find_fragmented_partitions
from filmstrata.plans.cleaning import find_resent_files
from filmstrata.sources.bronze_files import BronzeFolder
from filmstrata.streaming.runner import StreamRunner
from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    NOON,
    list_data_files,
    make_df,
    key,
    make_json_line,
    make_bronze_lines,
    to_local_path,
    make_movie,
    make_api_page,
    write_text_file,
    run,
)


def test_ingest_writes_one_dated_file_per_run_in_listing_order(spark, lake):
    edge_case_movie = make_movie(
        2, title='Año "cero"\n\u2028🎬', genre_ids="none", poster="/made-up.jpg"
    )
    pages = run(
        datetime(2026, 3, 8, 2, 30),
        [make_movie(9), edge_case_movie],
        [],
        [{}, make_movie(9)],
    )
    report = ingest_pages(
        make_df(spark, "api_pages", pages[::-1] * 2), lake.bronze
    ).first()

    (name,) = list_data_files(lake.bronze.folder, ".json")
    assert name.startswith("year=2026/month=03/day=08/data_2026-03-08T02-30-00")
    assert (report.record_count, report.path) == (4, f"{lake.bronze.folder}/{name}")
    text = to_local_path(report.path).read_text("utf-8")
    records = [json.loads(line) for line in text.split("\n")]
    assert [record["id"] for record in records] == [9, 2, None, 9]
    assert [record["source_page"] for record in records] == [1, 1, 3, 3]
    assert all(list(record) == schemas.BRONZE_RECORD.names for record in records)
    assert (records[1]["title"], records[1]["genre_ids"]) == (
        edge_case_movie["title"],
        None,
    )
    assert records[0]["ingestion_timestamp"] == "2026-03-08T02:30:00.000000+00:00"
    assert "Año" in text


@pytest.mark.parametrize(
    "fault, damage",
    [
        ("http_error", {"http_status": 429}),
        ("timeout", {"http_status": None}),
        ("unreadable_body", {"body": '{"results": ['}),
        ("not_fetched", {"page_no": 6}),
    ],
)
def test_run_with_bad_page_reports_failure_and_writes_nothing(
    spark, lake, fault, damage
):
    pages = run(NOON, [make_movie()])
    pages[2].update(damage)
    report = ingest_pages(make_df(spark, "api_pages", pages), lake.bronze).first()
    assert (report.status, report.first_bad_page, report.pages_processed) == (
        "failed",
        3,
        2,
    )
    assert report.faults == ["none", "none", fault, "none", "none"]
    assert not list_data_files(lake.bronze.folder, ".json")


def test_ingest_is_idempotent(spark, lake):
    first_run = run(NOON, [make_movie(1)])
    second_run = run(NOON + DAY, [make_movie(2)])
    ingest_pages(
        make_df(spark, "api_pages", [*first_run, make_api_page(NOON + DAY)]),
        lake.bronze,
    )
    ingest_pages(make_df(spark, "api_pages", first_run + second_run), lake.bronze)
    assert len(list_data_files(lake.bronze.folder, ".json")) == 2
    assert_same_rows(lake.bronze.records().select("id"), [(1,), (2,)])


@pytest.mark.parametrize("whole_file_bytes", [0, 100, 1 << 20])
def test_line_numbers_match_for_whole_file_and_split_reads(
    spark, settings, tmp_path, whole_file_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    folder = tmp_path / "the lake+%"
    lines_by_file = {
        "year=2026/month=05/day=20/é 1+%41": [
            make_json_line(id, title="a\u2028b") for id in range(60)
        ],
        "short": ["", "{}\r", " "],
    }
    for name, lines in lines_by_file.items():
        write_text_file(folder, f"{name}.json", "\ufeff" + "\n".join(lines) + "\n")
    write_text_file(folder, "notes.txt", "no Bronze file")

    bronze = BronzeFolder(spark, str(folder), whole_file_bytes=whole_file_bytes)
    expected = [
        row
        for name, lines in lines_by_file.items()
        for row in make_bronze_lines(key(name), *lines)
    ]
    assert_same_rows(bronze.lines(), [row.values() for row in expected])


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_non_utf8_line_is_flagged_as_malformed(spark, tmp_path, whole_file_bytes):
    (tmp_path / "a.json").write_bytes(
        b"\n".join([make_json_line(1).encode(), make_json_line(2).encode("latin-1")])
    )
    lines_df = BronzeFolder(
        spark, str(tmp_path), whole_file_bytes=whole_file_bytes
    ).lines()
    parsed_df = parse_lines(lines_df).select(
        "line_no", "is_bad", "record.original_title"
    )
    assert_same_rows(parsed_df, [(1, False, "Película 1"), (2, True, None)])


def test_reads_only_requested_files_and_lists_only_their_partitions(spark, tmp_path):
    names = [
        f"year=2026/month=05/day={day}/{name}" for day in (20, 21) for name in "ab"
    ]
    for name in names:
        write_text_file(tmp_path, f"{name}.json", "{}")
    requested_files = [
        (key(names[0]),),
        (key("year=2026/month=06/day=01/gone"),),
        ("elsewhere.json",),
    ]
    lines_df = BronzeFolder(spark, str(tmp_path)).lines(
        make_df(spark, "source_file string", requested_files)
    )
    (tmp_path / f"{names[1]}.json").unlink()
    assert_same_rows(lines_df, [(key(names[0]), 1, "{}")])
    assert all("day=20" in file for file in lines_df.inputFiles())


def test_listing_includes_each_visible_file_once_at_any_depth(lake):
    names = [
        "top",
        "year=2026/ä+%41",
        "year=2026/misc/b",
        "year=2026/month=05/day=20/hour=1/c",
    ]
    for name in [*names, "_reports/x", "year=2026/.draft"]:
        write_text_file(
            lake.bronze.folder, f"{name}.json", "" if name == "top" else "{}"
        )
    listing_df = lake.bronze.listing().select("source_file", "has_no_bytes")
    assert_same_rows(listing_df, [(key(name), name == "top") for name in names])


def test_stream_includes_lines_from_small_and_large_files(spark, tmp_path):
    write_text_file(tmp_path / "bronze", "year=2026/small.json", "{}\n[]")
    write_text_file(tmp_path / "bronze", "large.json", make_json_line())
    bronze = BronzeFolder(spark, str(tmp_path / "bronze"), whole_file_bytes=9)
    collected_rows = []
    runner = StreamRunner(str(tmp_path / "progress"))
    runner.run(
        bronze.new_lines(),
        lambda batch_df, _: collected_rows.extend(batch_df.collect()),
    )
    small_file_rows = [
        (key("year=2026/small"), 1, "{}"),
        (key("year=2026/small"), 2, "[]"),
    ]
    assert_same_rows(
        collected_rows, [*small_file_rows, (key("large"), None, make_json_line())]
    )


def test_only_loadable_duplicate_files_count_as_resent(spark):
    contents = {
        "sound": [make_json_line(1), make_json_line(1), make_json_line(2)],
        "blank": [" "],
        "bad": [make_json_line(1), "]"],
    }
    lines = [
        row
        for name, texts in contents.items()
        for file in (key(f"{name} 1"), key(f"{name} 2"), f"0 elsewhere/{name}.json")
        for row in make_bronze_lines(file, *texts)
    ]
    resent_df = find_resent_files(make_df(spark, "bronze_lines", lines))
    assert_same_rows(resent_df, [(key("sound 2"), key("sound 1"), 3, 2)])


def test_large_file_does_not_mask_partition_fragmentation(spark):
    sizes_by_day = {20: [8 << 30] + [2048] * 60, 21: [8 << 30, 200 << 20, 2048]}
    objects = [
        (f"2silver/movies/year=2026/month=05/day={day}/{i}.parquet", size, NOON)
        for day in sizes_by_day
        for i, size in enumerate(sizes_by_day[day])
    ]
    fragmented_df = find_fragmented_partitions(make_df(spark, "lake_objects", objects))
    assert_same_rows(fragmented_df, [(NOON.date(), 60, 60 * 2048, 59)])


def test_malformed_line_fails_only_its_file_and_is_reported(spark, tmp_path):
    lines = make_bronze_lines(
        key("good"), f" {make_json_line(1)}, \r", "", make_json_line(1)
    )
    lines += make_bronze_lines(key("bad"), make_json_line(2), make_json_line(3)[:-1])
    records_df = read_records(make_df(spark, "bronze_lines", lines), str(tmp_path))
    assert_same_rows(records_df.select("line_no", "id"), [(1, 1), (3, 1)])
    (report_path,) = tmp_path.iterdir()
    assert_same_rows(spark.read.parquet(str(report_path)), [(key("bad"), 1, 1)])


def test_quarantine_stores_entire_failed_file_and_is_idempotent(spark, tmp_path):
    failed_file_lines = make_bronze_lines(key("bad"), make_json_line(1), "  oops\t", "")
    lines_df = make_df(
        spark,
        "bronze_lines",
        failed_file_lines + make_bronze_lines(key("good"), make_json_line(2)),
    )
    for _ in range(2):
        bad_lines_df = quarantine_files(lines_df, str(tmp_path))
        assert_same_rows(bad_lines_df, [(key("bad"), 2, "  oops\t", 1, 1)])
    quarantined_df = spark.read.schema(schemas.BRONZE_LINES).parquet(str(tmp_path))
    assert_same_rows(quarantined_df, [row.values() for row in failed_file_lines])

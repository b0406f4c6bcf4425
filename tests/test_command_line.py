"""Test the CLI against a data lake that it builds from a few API pages."""

import re
from pathlib import Path

import pytest

from filmstrata.cli import main
from filmstrata.queries.index import all_queries
from filmstrata.sources.gold_tables import MOVIE_RANKING
from filmstrata.workspace import generate_unique_name
from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    NOON,
    list_data_files,
    append_stream_file,
    make_df,
    key,
    make_json_line,
    make_movie,
    make_file_event,
    write_text_file,
    make_parsed_record,
    run,
    make_snapshot,
)


@pytest.fixture
def call(spark, capsys):
    """Provide a function that runs a CLI command with options and returns its stdout."""

    def run_command(command, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        main([command, *flags])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def folder_of(tmp_path):
    """Provide a function that appends rows to an input table and returns the table's directory."""

    def append_rows(table_name, *rows):
        append_stream_file(tmp_path, table_name, rows)
        return tmp_path / f"{table_name}.parquet"

    return append_rows


@pytest.fixture
def pages(folder_of):
    return folder_of(
        "api_pages",
        *run(NOON, [make_movie(1), make_movie(2)]),
        *run(NOON + DAY, [make_movie(1)]),
    )


@pytest.fixture
def database():
    return generate_unique_name("test")


def test_list_prints_every_query_with_description(call):
    entries = [line.split(maxsplit=1) for line in call("list").splitlines()]
    assert [name for name, _ in entries] == list(all_queries())
    assert all(description.endswith(".") for _, description in entries)


def test_query_docs_match_list_output(call):
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    entries = [tuple(line.split(maxsplit=1)) for line in call("list").splitlines()]
    assert re.findall(r"\| `(\w+)` \| (.*) \|", query_docs) == entries


def test_query_handles_as_of_and_output_options(spark, call, awkward, tmp_path):
    output = tmp_path / "result"
    call(
        "query",
        name="dashboard_kpis",
        data=awkward,
        as_of="2030-01-01T00:00Z",
        output=output,
    )
    assert spark.read.parquet(str(output)).first().total_peliculas == 0
    with pytest.raises(SystemExit, match="does not depend on --as-of"):
        call("query", name="silver_preview", data=awkward, as_of="2030-01-01")


def test_layers_can_be_built_individually(spark, call, lake, pages, database, tmp_path):
    bronze = lake.bronze.folder
    silver = lake.silver.path
    gold = lake.gold.folder
    assert "success" in call("ingest", pages=pages, bronze=bronze)
    write_text_file(bronze, "bad.json", "a line made up for the test")
    assert "failed" in call("load", bronze=bronze, silver=silver)
    assert "made up" in call(
        "quarantine", bronze=bronze, target=tmp_path / "quarantine"
    )
    call("compact", silver=silver)
    assert "2026-05-21" in call("sync-catalog", silver=silver, database=database)
    call("refresh", silver=silver, gold=gold, as_of=NOON, database=database)
    assert "score_desempeno" in call("describe", database=database)
    call("export-feeds", gold=gold, target=tmp_path / "feeds")
    assert spark.read.parquet(str(tmp_path / "feeds" / "ranking")).count() == 2


def test_queries_and_sql_do_not_modify_lake(call, lake, pages, database):
    call("run", pages=pages, lake=lake.root, as_of=NOON, database=database)
    files_before = list_data_files(lake.root)
    other_database = generate_unique_name("test")
    assert "Film 2" in call(
        "query", name="top_ten_recommended", data=lake.root, as_of=NOON
    )
    assert "Drama" in call("query", name="genre_names_from_ids", data=lake.root)
    assert "50.0" in call("measures", gold=lake.gold.folder)
    statement = """
        SELECT count(*) || ' snapshots' FROM gold_ranking_peliculas JOIN silver_movies USING (id)
    """
    assert "3 snapshots" in call(
        "sql", lake=lake.root, statement=statement, database=other_database
    )
    assert "silver_movies" in call(
        "sql", lake=lake.root, statement="SHOW TABLES", database=other_database
    )
    assert "dias_observados" in call(
        "describe", lake=lake.root, database=generate_unique_name("test")
    )
    assert list_data_files(lake.root) == files_before


def test_invalid_data_location_raises_file_not_found(call, tmp_path):
    with pytest.raises(FileNotFoundError):
        call("query", name="top_ten_recommended", data=tmp_path)
    with pytest.raises(FileNotFoundError):
        call("measures", gold=tmp_path)


def test_maintenance_commands_run_on_existing_lake(
    call, lake, pages, database, tmp_path
):
    stdout = call("run", pages=pages, lake=lake.root, as_of=NOON, database=database)
    assert "silver_rows_added=3" in stdout
    write_text_file(
        tmp_path / "resent",
        "a.json",
        f"{make_json_line(1, title='Corrected')}\n{make_json_line(3)}",
    )
    silver = lake.silver.path
    path_options = {
        "bronze": tmp_path / "resent",
        "silver": silver,
        "rejects": tmp_path / "rejects",
    }

    assert "inserted" in call(
        "merge-movies", target=tmp_path / "movies", **path_options
    )
    assert "Drama" in call("merge-totals", target=tmp_path / "totals", **path_options)
    assert "Corrected" not in call("append", **path_options)
    call("reprocess", **path_options)
    assert "Corrected" in call(
        "rebuild-periods", silver=silver, target=tmp_path / "periods"
    )
    date_range = {"since": "2026-05-20", "until": "2026-05-23"}
    assert "2026-05-22 15:00" in call(
        "backfill", silver=silver, target=tmp_path / "past", **date_range
    )
    call("adopt", source=silver, silver=tmp_path / "copy", database=database)
    assert_same_rows(
        lake.spark.table(f"{database}.silver_movies").select("id"), [(1,), (1,), (3,)]
    )


def test_streaming_commands_propagate_pages_to_gold(
    call, folder_of, lake, pages, database
):
    call("follow-pages", pages=pages, lake=lake.root)
    call("follow-bronze", lake=lake.root, as_of=NOON, database=database)
    assert lake.gold.read(MOVIE_RANKING).count() == 2

    write_text_file(lake.bronze.folder, "extra.json", make_json_line(3))
    events_dir = folder_of("file_events", make_file_event(1, NOON, key("extra")))
    assert "loaded" in call("follow-notices", notices=events_dir, lake=lake.root)
    call("follow-requests", lake=lake.root, as_of=NOON, database=database)
    assert lake.gold.read(MOVIE_RANKING).count() == 3

    records_dir = folder_of(
        "bronze_records", make_parsed_record(popularity=99.5, vote_average=1.0)
    )
    assert "99.5" in call(
        "watch-overexposure", records=records_dir, lake=lake.root, as_of=NOON
    )


def test_multiple_monitors_can_share_one_lake(call, folder_of, lake):
    snapshots_dir = folder_of("silver_movies", make_snapshot())
    records_dir = folder_of(
        "bronze_records",
        make_parsed_record(vote_count=1),
        make_parsed_record("b", at=NOON + DAY),
    )
    events_dir = folder_of("file_events", make_file_event(1, NOON, key("a")))
    object_row = {"object_key": key("a"), "size_bytes": 1, "modified_at": NOON}
    objects_dir = folder_of("lake_objects", object_row)
    root = lake.root
    assert "Film 1" in call("track-movies", snapshots=snapshots_dir, lake=root)
    assert "Drama" in call("track-genres", snapshots=snapshots_dir, lake=root)
    assert "2026-05-21" in call("track-votes", records=records_dir, lake=root)
    assert "2026-05-21" in call("watch-quality", records=records_dir, lake=root)
    assert "2026-05-20" in call("watch-bursts", notices=events_dir, lake=root)
    assert "on_time" in call(
        "watch-announcements", objects=objects_dir, notices=events_dir, lake=root
    )


def test_monitors_read_ingested_files_under_custom_prefix(
    call, folder_of, lake, database
):
    low_vote_movie = make_movie(1, vote_count=9)
    overexposed_movie = make_movie(2, popularity=99.5, vote_average=1.0)
    pages_dir = folder_of(
        "api_pages",
        *run(NOON, [low_vote_movie, overexposed_movie]),
        *run(NOON + DAY, [make_movie(1)]),
    )
    lake_options = {"lake": lake.root, "prefix": "raw/top-rated"}
    assert "added=2" in call(
        "run", pages=pages_dir, as_of=NOON, database=database, **lake_options
    )
    assert "2026-05-21" in call("track-votes", **lake_options)
    assert "2026-05-21" in call("watch-quality", **lake_options)
    assert "raw/top-rated/year=2026" in call(
        "watch-overexposure", as_of=NOON, **lake_options
    )


def test_file_events_for_another_bucket_are_ignored(call, folder_of, lake):
    write_text_file(lake.bronze.folder, "a.json", make_json_line(1))
    events_dir = folder_of("file_events", make_file_event(1, NOON, key("a")))
    assert "a.json" not in call(
        "follow-notices", notices=events_dir, lake=lake.root, bucket="ours"
    )
    assert lake.silver.is_new()


def test_compaction_between_tracker_runs_does_not_double_count(spark, call, lake):
    def append_and_get_window_counts(*rows):
        lake.silver.append_load(make_df(spark, "silver_movies", rows))
        call("track-genres", snapshots=lake.silver.path, lake=lake.root)
        windows_df = spark.read.parquet(lake.table_path("genre_windows"))
        return {row.row_count for row in windows_df.collect()}

    assert append_and_get_window_counts(make_snapshot(1), make_snapshot(2)) == {2}
    call("compact", silver=lake.silver.path)
    assert append_and_get_window_counts() == {2}
    assert append_and_get_window_counts(make_snapshot(3)) == {3}

"""Test the four Gold tables against hand-computed results, their refresh, and the full pipeline."""

from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from filmstrata.jobs import ingest
from filmstrata.jobs.end_to_end import LayerCounts, run_lake
from filmstrata.jobs.gold_refresh import refresh_gold, refresh_if_stale
from filmstrata.jobs.serving import export_feeds
from filmstrata.plans import gold
from filmstrata.plans.snapshots import get_latest_snapshots, filter_recent_snapshots
from filmstrata.sources.bronze_files import BronzeFolder
from filmstrata.sources.gold_tables import (
    GENRE_PERFORMANCE,
    GENRE_TREND,
    GOLD_SCHEMAS,
    LEGACY_TABLE,
    MOVIE_RANKING,
    OVEREXPOSED_MOVIES,
)
from filmstrata.sources.silver_table import SilverTable
from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    NOON,
    list_data_files,
    make_df,
    make_movie,
    write_text_file,
    run,
    make_snapshot,
)
from tests.stopping import parametrize_crash_points, run_until_crash

AS_OF = NOON + 30 * DAY

HIT = make_snapshot(
    1, genres="Heist, Farce", popularity=120.0, vote_average=8.0, vote_count=1000
)
SLEEPER = make_snapshot(
    2, genres="Western", popularity=20.0, vote_average=6.5, vote_count=350
)
LOW_RATED_POPULAR_MOVIE = make_snapshot(
    3, genres="Heist, Heist", popularity=180.0, vote_average=5.0, vote_count=100
)


def make_recent_snapshots_df(spark, *snapshots):
    return filter_recent_snapshots(make_df(spark, "silver_movies", snapshots), AS_OF)


def movies(spark, *snapshots):
    return get_latest_snapshots(make_recent_snapshots_df(spark, *snapshots))


@pytest.fixture
def published(spark, lake):
    lake.silver.append_history(
        make_df(spark, "silver_movies", [HIT, SLEEPER, LOW_RATED_POPULAR_MOVIE])
    )
    refresh_gold(lake.silver, lake.gold, AS_OF)
    return lake


def test_lookback_filter_applies_before_latest_snapshot_selection(spark):
    rows = [
        make_snapshot(1),
        make_snapshot(1, NOON + DAY, vote_count=99),
        make_snapshot(2, NOON - DAY / 86_400),
    ]
    rows += [
        make_snapshot(3, None),
        make_snapshot(4),
        make_snapshot(4, AS_OF + DAY, popularity=None),
    ]
    assert_same_rows(
        movies(spark, *rows).select("id", "popularity"), [(1, 50.0), (4, None)]
    )


def test_movie_score_truncates_vote_count_to_hundreds(spark):
    ranking_df = gold.build_movie_ranking(
        movies(spark, HIT, SLEEPER, make_snapshot(4, vote_average=None))
    )
    assert_same_rows(
        ranking_df.select("id", "score_recomendacion"),
        [(1, 82.0), (2, 34.6), (4, None)],
    )


def test_genre_score_includes_all_votes_and_duplicate_mentions(spark):
    movies_df = movies(
        spark,
        HIT,
        SLEEPER,
        LOW_RATED_POPULAR_MOVIE,
        make_snapshot(4, genres=""),
        make_snapshot(5, genres=None),
    )
    expected = [
        ("Farce", 1, 120.0, 120.0, 8.0, 1000.0, 82.0),
        ("Western", 1, 20.0, 20.0, 6.5, 350.0, 34.7),
        ("Heist", 2, 160.0, 180.0, 6.0, 400.0, 88.8),
        ("", 1, 50.0, 50.0, 7.0, 500.0, 49.0),
    ]
    assert_same_rows(gold.build_genre_performance(movies_df), expected)


def test_overexposure_uses_strict_comparison_with_both_means(spark):
    mean_rated_movie = make_snapshot(4, popularity=900.0, vote_average=6.5)
    overexposed_df = gold.overexposed_movies(
        movies(spark, HIT, SLEEPER, LOW_RATED_POPULAR_MOVIE)
    )
    assert_same_rows(overexposed_df.select("id"), [(3,)])
    assert gold.overexposed_movies(movies(spark, SLEEPER, mean_rated_movie)).isEmpty()


def test_genre_trend_compares_rounded_daily_means_and_requires_two_days(spark):
    rows = [
        make_snapshot(5, popularity=10.006),
        make_snapshot(5, NOON + DAY, popularity=99.0),
        SLEEPER,
    ]
    rows += [
        make_snapshot(id, NOON + 2 * DAY, popularity=id + 0.004) for id in (5, 5, 8)
    ]
    assert_same_rows(
        gold.build_genre_trend(make_recent_snapshots_df(spark, *rows)),
        [("Drama", 10.01, 6.0, -4.01, 3)],
    )


def test_refresh_replaces_tables_and_files_and_drops_legacy_table(spark, published):
    catalog = published.catalog
    files_before = list_data_files(published.gold.folder)
    assert spark.table(catalog.name_of(MOVIE_RANKING)).count() == 3
    spark.range(1).write.saveAsTable(catalog.name_of(LEGACY_TABLE))

    refresh_gold(published.silver, published.gold, AS_OF + DAY)
    for name, schema in GOLD_SCHEMAS.items():
        table_df = spark.table(catalog.name_of(name))
        assert (table_df.schema, table_df.count()) == (schema, 0)
    assert not files_before & list_data_files(published.gold.folder)
    assert not catalog.has(LEGACY_TABLE)


def test_gold_is_unchanged_when_silver_read_fails(published):
    write_text_file(
        published.silver.folder_of(NOON), "damaged.parquet", "made up for the test"
    )
    with pytest.raises(Exception, match="damaged.parquet"):
        refresh_gold(published.silver, published.gold, AS_OF)
    assert published.gold.read(MOVIE_RANKING).count() == 3


def test_gold_is_unchanged_when_silver_path_is_missing(spark, published):
    with pytest.raises(FileNotFoundError):
        refresh_gold(
            SilverTable(spark, f"{published.root}/silver"), published.gold, AS_OF
        )
    assert published.gold.read(MOVIE_RANKING).count() == 3


def test_refresh_recovers_after_partial_failure(published):
    def failing_transform(df):
        return df.filter(raise_error("cannot build").isNull())

    with patch.object(gold, "overexposed_movies", failing_transform):
        with pytest.raises(Exception, match="cannot build"):
            refresh_gold(published.silver, published.gold, AS_OF)
    assert refresh_if_stale(published.silver, published.gold, AS_OF)
    assert not refresh_if_stale(published.silver, published.gold, AS_OF)
    assert published.gold.read(OVEREXPOSED_MOVIES).count() == 1


def test_exported_feeds_are_complete_and_sorted_across_part_files(
    published, as_if_large, tmp_path
):
    files_before = list_data_files(published.gold.folder)
    export_feeds(published.gold, str(tmp_path / "feeds"))
    part_files = sorted((tmp_path / "feeds" / "ranking").glob("*.parquet"))
    rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    assert [row["id"] for row in rows] == [3, 1, 2]
    assert list(rows[0]) == GOLD_SCHEMAS[MOVIE_RANKING].names
    assert list_data_files(published.gold.folder) == files_before


def make_two_run_pages_df(spark):
    pages = run(
        NOON, [make_movie(1), make_movie(2, vote_count=5)], [make_movie(1)]
    ) + run(NOON + DAY, [make_movie(1)])
    return make_df(spark, "api_pages", pages)


def test_pipeline_reports_layer_counts_and_rerun_is_noop(spark, lake):
    gold_counts = {
        GENRE_PERFORMANCE: 1,
        MOVIE_RANKING: 1,
        OVEREXPOSED_MOVIES: 0,
        GENRE_TREND: 1,
    }
    assert run_lake(make_two_run_pages_df(spark), lake, AS_OF) == LayerCounts(
        4, 2, True, gold_counts
    )
    listing_patch = patch.object(
        BronzeFolder, "listing", autospec=True, side_effect=BronzeFolder.listing
    )
    with patch.object(
        ingest, "assemble_runs"
    ) as mock_assemble_runs, listing_patch as mock_listing:
        assert run_lake(make_two_run_pages_df(spark), lake, AS_OF) == LayerCounts(
            4, 0, False, gold_counts
        )
    mock_assemble_runs.assert_not_called()
    assert mock_listing.call_args.args[1].isEmpty()


def test_gold_refreshes_from_externally_written_silver(spark, lake):
    for id in (1, 2):
        snapshot_df = make_df(spark, "silver_movies", [make_snapshot(id)])
        snapshot_df.write.parquet(lake.silver.folder_of(NOON), mode="append")
        assert refresh_if_stale(lake.silver, lake.gold, AS_OF)
        assert lake.gold.read(MOVIE_RANKING).count() == id


def test_external_file_makes_gold_stale_only_within_lookback_window(spark, published):
    for id, day, should_refresh in [
        (7, NOON - DAY, False),
        (8, NOON, True),
        (9, AS_OF + DAY, True),
    ]:
        snapshot_df = make_df(spark, "silver_movies", [make_snapshot(id, day)])
        snapshot_df.write.parquet(published.silver.folder_of(day), mode="append")
        assert (
            refresh_if_stale(published.silver, published.gold, AS_OF) == should_refresh
        )
        assert not refresh_if_stale(published.silver, published.gold, AS_OF + DAY)
    ranked_ids_df = published.gold.read(MOVIE_RANKING).select("id")
    assert_same_rows(ranked_ids_df, [(1,), (2,), (3,), (8,), (9,)])


@parametrize_crash_points
def test_pipeline_recovers_after_crash(spark, lake, stop_point):
    run_pipeline = partial(run_lake, make_two_run_pages_df(spark), lake, AS_OF)
    run_until_crash(stop_point, run_pipeline)
    assert run_pipeline().gold_refreshed
    assert lake.silver.read().count() == 2


def test_pipeline_skips_gold_when_all_records_are_rejected(spark, lake):
    pages_df = make_df(spark, "api_pages", run(NOON, [make_movie(vote_count=5)]))
    assert not run_lake(pages_df, lake, AS_OF).gold_refreshed
    assert not lake.catalog.has(MOVIE_RANKING)

"""Physical plan properties required for the jobs to scale across a cluster."""

import re

import pytest

from filmstrata.jobs.gold_refresh import read_window
from filmstrata.operators.joins import filter_new_keys
from filmstrata.operators.ranges import with_range_bucket
from filmstrata.plans import cleaning, dashboard, gold, promotion
from filmstrata.queries import inputs
from filmstrata.sources.dataset import read_table
from filmstrata.sources.parquet import write_new
from tests.comparing import assert_same_rows
from tests.rows import DAY, NOON, make_df, write_text_file, make_snapshot


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def movies(spark, sample):
    return inputs.read_current_movies(spark, sample, inputs.AS_OF)


def test_gold_prunes_columns_and_pushes_down_filters(plan_of, movies):
    plan = plan_of(gold.build_genre_performance(movies), "formatted")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected = [
        "id",
        "genres",
        "popularity",
        "vote_average",
        "vote_count",
        "ingestion_timestamp",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected
    assert "GreaterThanOrEqual(vote_count,100)" in plan
    assert "GreaterThanOrEqual(ingestion_timestamp,2026-05-02T15:00)" in plan


def test_gold_prunes_partitions_before_window(spark, lake):
    lake.silver.append_history(make_df(spark, "silver_movies", [make_snapshot()]))
    write_text_file(
        lake.silver.folder_of(NOON - 31 * DAY),
        "damaged.parquet",
        "made up for the test",
    )
    assert read_window(lake.silver, NOON).count() == 1


def test_movie_ranking_partially_aggregates_before_single_shuffle(plan_of, movies):
    _, pre_shuffle_plan = plan_of(gold.build_movie_ranking(movies)).split("Exchange")
    assert "partial_max_by" in pre_shuffle_plan


def test_top_n_queries_apply_limit_per_partition(plan_of, movies):
    assert "TakeOrderedAndProject" in plan_of(
        dashboard.get_top_movies(gold.build_movie_ranking(movies))
    )
    per_genre_plan = plan_of(promotion.get_top_movies_per_genre(movies))
    assert re.search(r"WindowGroupLimit \[genre.*, 10, Partial", per_genre_plan)


def test_load_parses_once_and_shuffles_once(plan_of, spark, sample):
    plan = plan_of(
        cleaning.parse_and_clean_lines(read_table(spark, sample, "bronze_lines"))
    )
    assert plan.count("from_json(") == plan.count("Exchange") == 1


def test_filter_new_keys_pushes_down_batch_key_range(plan_of, spark, tmp_path):
    log_df = write_new(spark.range(0, 100, 2), str(tmp_path / "log"))
    new_keys_df = filter_new_keys(log_df, spark.range(40, 45), "id")
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,44)" in plan_of(
        new_keys_df, "formatted"
    )
    assert_same_rows(new_keys_df, [(41,), (43,)])


def test_range_buckets_stay_balanced_on_skewed_data(spark, as_if_large):
    skewed_df = spark.range(8000).selectExpr(
        "IF(id < 100, id * 1e9, 5 + id / 1e9) AS value"
    )
    bucket_sizes_df = with_range_bucket(skewed_df, "value").groupBy("_range").count()
    assert max(row["count"] for row in bucket_sizes_df.collect()) < 2000

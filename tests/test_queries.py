"""Test built-in queries against their reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from filmstrata.operators import timeline
from filmstrata.queries import inputs
from filmstrata.queries.index import all_queries, all_sql
from tests.comparing import assert_same_rows, fetch_sql_rows, get_sql_dtypes
from tests.rows import write_dataset
from tests.spark_settings import LARGE_DATA_CONF

QUERIES, SQL = all_queries(), all_sql()

# Reports that return a fixed number of rows, even on empty input.
FIXED_ROW_COUNTS = {
    "catalog_describe": 45,
    "dashboard_kpis": 1,
    "gold_refresh": 4,
    "silver_column_profile": 15,
    "silver_rule_audit": 6,
}


def submit_selected_queries(request, spark, dataset):
    """Return a `(dtypes, rows)` future for each query whose selected test uses the calling fixture.

    Queries run concurrently because a single query leaves most cores idle on small data.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, dataset)
        return result_df.dtypes, result_df.collect()

    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_the_sample(request, spark, sample):
    return submit_selected_queries(request, spark, sample)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward):
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return submit_selected_queries(request, session, awkward)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return submit_selected_queries(
        request, spark, write_dataset(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_data(on_the_sample, sample, name):
    dtypes, rows = on_the_sample[name].result()
    assert dtypes == get_sql_dtypes(sample, SQL[name])
    assert_same_rows(rows, fetch_sql_rows(sample, SQL[name]))


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_cases_without_broadcast_joins(
    on_awkward_rows, awkward, name
):
    dtypes, rows = on_awkward_rows[name].result()
    assert dtypes == get_sql_dtypes(awkward, SQL[name])
    assert_same_rows(rows, fetch_sql_rows(awkward, SQL[name]))
    assert rows, "the dataset should give every query something to find"


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(on_empty_tables, name):
    _, rows = on_empty_tables[name].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name",
    [
        "popularity_spikes",
        "vote_count_drops",
        "movie_attribute_history",
        "change_since_last_snapshot",
    ],
)
def test_matches_sql_with_skewed_keys(spark, sample, as_if_large, monkeypatch, name):
    monkeypatch.setattr(
        timeline, "heavy_keys", partial(timeline.heavy_keys, min_rows=40)
    )
    assert len(timeline.heavy_keys(inputs.silver(spark, sample), "id")) > 1
    assert_same_rows(QUERIES[name](spark, sample), fetch_sql_rows(sample, SQL[name]))


def test_preview_returns_ten_silver_rows(spark, awkward):
    silver_rows = fetch_sql_rows(awkward, "SELECT * FROM silver_movies")
    preview_rows = [
        tuple(row) for row in QUERIES["silver_preview"](spark, awkward).collect()
    ]
    assert len(preview_rows) == 10
    assert all(
        preview_rows.count(row) <= silver_rows.count(row) for row in preview_rows
    )


def test_catalog_describes_silver_and_all_gold_tables(spark, awkward):
    sql_by_table = {
        "silver_movies": "SELECT * FROM silver_movies",
        "gold_performance_genero": SQL["gold_genre_performance"],
        "gold_ranking_peliculas": SQL["gold_movie_ranking"],
        "gold_peliculas_sobreexpuestas": SQL["gold_overexposed_movies"],
        "gold_tendencia_generos": SQL["gold_genre_trend"],
    }
    sql_to_spark_types = {"INTEGER": "int", "VARCHAR": "string"}
    expected = [
        (table, column, position, sql_to_spark_types.get(sql_type, sql_type.lower()))
        for table, query in sql_by_table.items()
        for position, (column, sql_type, *_) in enumerate(
            fetch_sql_rows(awkward, f"DESCRIBE {query}"), 1
        )
    ]
    assert_same_rows(QUERIES["catalog_describe"](spark, awkward), expected)

"""Test approximate queries against exact results."""

import numpy as np

from filmstrata.queries import genres, history
from tests.comparing import fetch_reference_rows


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate > 0) == (
        exact > 0
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, either_dataset):
    query = """
        SELECT genre, list(popularity)
        FROM (SELECT popularity, unnest(list_distinct(pieces)) AS genre FROM recent)
        WHERE popularity IS NOT NULL
        GROUP BY genre
    """
    values_by_genre = {
        genre: np.array(values)
        for genre, values in fetch_reference_rows(either_dataset, query)
    }
    rows = genres.approx_genre_quantiles(spark, either_dataset).collect()
    assert sorted(row.genre for row in rows) == sorted(values_by_genre)
    for genre, count, min_value, max_value, *estimates in rows:
        values = values_by_genre[genre]
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, probability in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert estimate in values
            assert np.mean(values < estimate) <= probability + 0.005
            assert np.mean(values <= estimate) >= probability - 0.005


def test_weekly_reach_is_within_five_percent(spark, either_dataset):
    query = """
        SELECT week, genre, count(*), count(DISTINCT id)
        FROM (SELECT week, id, unnest(list_distinct(pieces)) AS genre FROM trusted)
        GROUP BY ALL
    """
    rows = genres.approx_genre_reach(spark, either_dataset).collect()
    for actual, expected in zip(
        sorted(rows), sorted(fetch_reference_rows(either_dataset, query)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert is_close(actual.movie_estimate, expected[3])


def test_approx_most_listed_finds_all_heavy_hitters(spark, either_dataset):
    exact_counts = dict(
        fetch_reference_rows(
            either_dataset, "SELECT id, count(*) FROM silver_movies GROUP BY id"
        )
    )
    total = sum(exact_counts.values())
    rows = history.approx_most_listed(spark, either_dataset).collect()
    assert {row.id for row in rows} >= {
        id for id, count in exact_counts.items() if count >= total / 200
    }
    for id, estimate, total_rows in rows:
        assert total_rows == total
        assert exact_counts[id] >= total / 400 >= abs(estimate - exact_counts[id])


def test_catalog_sizes_are_within_five_percent(spark, either_dataset):
    ids_by_day = dict(
        fetch_reference_rows(
            either_dataset, "SELECT day, list(DISTINCT id) FROM trusted GROUP BY day"
        )
    )
    rows = history.approx_rolling_catalog_size(spark, either_dataset).collect()
    assert len(rows) == (max(ids_by_day) - min(ids_by_day)).days + 1
    for day, days_with_data, day_estimate, window_estimate in rows:
        window = [
            ids
            for other_day, ids in ids_by_day.items()
            if 0 <= (day - other_day).days < 30
        ]
        assert days_with_data == len(window)
        assert is_close(day_estimate, len(ids_by_day.get(day, [])))
        assert is_close(window_estimate, len(set().union(*window)))

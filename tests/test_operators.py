"""Test generic DataFrame operators against pure Python reference implementations."""

import json
from datetime import timedelta
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, spark_partition_id

from filmstrata import schemas
from filmstrata.operators import timeline
from filmstrata.operators.bounded import collect_at_most
from filmstrata.operators.bursts import merge_slices_into_bursts, aggregate_time_slices
from filmstrata.operators.components import connected_components
from filmstrata.operators.joins import Lookup
from filmstrata.operators.json_objects import with_json_members, with_json_object
from filmstrata.operators.ordering import (
    exact_quantiles,
    with_descending_rank,
    with_mean_rank,
    with_rank_across_partitions,
)
from tests.comparing import assert_same_rows
from tests.rows import NOON, make_df

parametrize_heavy_keys = pytest.mark.parametrize(
    "heavy", [[], [1], [1, 2, 3, 4]], ids=str
)


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def generate_skewed_time_series(seed, size=300):
    """Generate one value per key and timestamp.

    Key 1 has about half the rows, and many timestamps fall on hour boundaries.
    """
    rng = Random(seed)
    timestamps = [NOON + step * timedelta(minutes=15) for step in range(400)]
    key_ts_pairs = sorted(
        {(rng.choice([1, 1, 2, 3]), rng.choice(timestamps)) for _ in range(size)}
    )
    return [
        (key, ts, rng.choice([0.0, 1.0, 1.0, 1.0, 2.5])) for key, ts in key_ts_pairs
    ]


def make_time_series_df(spark, rows):
    return make_df(spark, "key long, at timestamp_ntz, value double", rows)


def test_json_object_validation_matches_python_parser(spark):
    # The malformed JSON variants below are synthetic.
    valid_json = (
        '{"id": 12, "title": "a \\" }", "genre_ids": [3, null], "more": {"x": [true]}}'
    )
    offsets = range(len(valid_json) + 1)
    payloads = [valid_json[:offset] for offset in offsets]
    payloads += [valid_json[:offset] + valid_json[offset + 1 :] for offset in offsets]
    payloads += [
        valid_json[:offset] + char + valid_json[offset:]
        for offset in offsets
        for char in "{}[],:\"'\\"
    ]
    payloads += [
        valid_json + suffix
        for suffix in (valid_json, f",{valid_json}", ',"x":1', '],"x":[1', " x", " ")
    ]
    payloads += [f"[{valid_json}]", "null", "7", '"text"']
    df = make_df(spark, "text string", [(text,) for text in payloads])
    df = with_json_members(
        with_json_object(df, "a", "text", schemas.MOVIE), "b", "text"
    )
    assert_same_rows(
        df.select("text", isnotnull("a"), isnotnull("b")),
        [(text, is_json_object(text), is_json_object(text)) for text in payloads],
    )


def test_array_type_mismatch_nulls_only_that_field(spark):
    invalid_values = ['"[1]"', '""', "3", "true", '{"id": 9}']
    rows = [
        (f'{{"id": 1, "genre_ids": {value}, "popularity": 0.1}}',)
        for value in invalid_values
    ]
    parsed_df = with_json_object(
        make_df(spark, "text string", rows), "movie", "text", schemas.MOVIE
    )
    actual_df = parsed_df.select("movie.id", "movie.genre_ids", "movie.popularity")
    assert_same_rows(actual_df, [(1, None, 0.1)] * len(invalid_values))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 2 things"):
        collect_at_most(spark.range(3), 2, "things")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    df = make_df(
        spark, "number long, key long", list(enumerate([1, 1, 2, 3, None] * 20))
    )
    lookup_df = make_df(
        spark, "key long, name string", [(1, "one"), (2, None), (4, "four")]
    )
    joined_df = Lookup(lookup_df, ["key"]).join(df, how, spread_by=["number"])
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_salted_lookup_distributes_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(4000).withColumn("key", col("id") * 0)
    joined_df = Lookup(spark.range(3).toDF("key"), ["key"]).join(
        skewed_df, spread_by=["id"]
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 2000


def test_lookup_respects_broadcast_threshold(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert Lookup(make_df(spark, "key string", [("x" * 1000,)]), ["key"]).is_small()
    assert not Lookup(make_df(spark, "key string", [("é" * 1000,)]), ["key"]).is_small()


def test_ranks_and_quantiles_are_exact(spark, as_if_large):
    rng = Random(1)
    values = [rng.choice([None, 0.0, 5.0, 5 + rng.random() / 99]) for _ in range(200)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(51)]
    non_null_values = [value for value in values if value is not None]
    df = make_df(spark, "number long, value double", list(enumerate(values)))

    def compute_rank(value):
        return 1 + sum(value is None or other > value for other in non_null_values)

    assert_same_rows(
        with_descending_rank(df, [], "value", "rank", spread_by=["number"]),
        [(index, value, compute_rank(value)) for index, value in enumerate(values)],
    )
    probabilities = {
        "lowest": 0.0,
        "median": 0.5,
        "upper": 0.7,
        "high": 0.93,
        "highest": 1.0,
    }
    expected = np.quantile(non_null_values, list(probabilities.values())).tolist()
    assert_same_rows(exact_quantiles(df, [], "value", probabilities), [expected])


def test_ties_spanning_sorted_partitions_share_a_rank(spark, as_if_large):
    rng, expected = Random(1), []
    for group in range(30):
        non_null_values = [
            rng.choice([-0.0, 0.0, 5.0, rng.uniform(-9, 9)]) for _ in range(group * 2)
        ]
        partition_id = 0
        for value in sorted(non_null_values, reverse=True) + [None] * rng.randrange(9):
            partition_id = rng.getrandbits(60) if rng.random() < 0.3 else partition_id
            rank = 1 + sum(value is None or other > value for other in non_null_values)
            expected.append((group, partition_id, value, rank))
    df = make_df(
        spark, "feed long, part long, value double", [row[:3] for row in expected]
    )
    assert_same_rows(
        with_rank_across_partitions(df, ["feed"], "value", "rank", part="part"),
        expected,
    )


def test_heavy_keys_returns_non_null_keys_meeting_row_threshold(spark):
    df = make_df(spark, "key long", [(key,) for key in [1, 2, 2, 3, 3, 3, None, None]])
    assert timeline.heavy_keys(df, "key", min_rows=2) == [3, 2]


@parametrize_heavy_keys
def test_asof_join_matches_latest_strictly_earlier_row(spark, as_if_large, heavy):
    right_rows = generate_skewed_time_series(1, 60) * 2 + [
        (1, None, 9.0),
        (1, NOON - timedelta(days=9), None),
    ]
    left_rows = (
        generate_skewed_time_series(2)
        + generate_skewed_time_series(2, 40)
        + [(4, NOON, 1.0), (1, NOON - timedelta(days=10), 1.0)]
    )

    def find_previous(key, ts):
        earlier_rows = [
            row[1:] for row in right_rows if row[0] == key and row[1] and row[1] < ts
        ]
        return max(earlier_rows, default=(None, None))

    input_dfs = (make_time_series_df(spark, rows) for rows in (left_rows, right_rows))
    assert_same_rows(
        timeline.asof_join(*input_dfs, "key", "at", heavy=heavy, spread_by=["value"]),
        [(key, ts, value, *find_previous(key, ts)) for key, ts, value in left_rows],
    )


@parametrize_heavy_keys
def test_trailing_totals_include_window_start_and_keep_precision_after_huge_values(
    spark, as_if_large, heavy
):
    rows = [(1, NOON - timedelta(minutes=1), 1e300), *generate_skewed_time_series(3)]
    lookback = timedelta(hours=5)

    def compute_totals(key, ts):
        values = [
            value
            for row_key, row_ts, value in rows
            if row_key == key and ts - lookback <= row_ts < ts
        ]
        return float(sum(values)), len(values)

    assert_same_rows(
        timeline.with_trailing_totals(
            make_time_series_df(spark, rows),
            "key",
            "at",
            "value",
            lookback,
            heavy=heavy,
        ),
        [(key, ts, value, *compute_totals(key, ts)) for key, ts, value in rows],
    )


@parametrize_heavy_keys
def test_validity_periods_split_on_every_change_including_reverts(
    spark, as_if_large, heavy
):
    rows = [
        (key, ts, value or None) for key, ts, value in generate_skewed_time_series(4)
    ]
    expected = []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        periods = [list(period) for _, period in groupby(key_rows, lambda row: row[2])]
        end_times = [period[0][1] for period in periods[1:]] + [None]
        for version, (period, end) in enumerate(zip(periods, end_times), start=1):
            _, start, value = period[0]
            expected.append((key, version, value, start, end, len(period)))
    actual_df = timeline.build_validity_periods(
        make_time_series_df(spark, rows), "key", "at", ["value"], heavy=heavy
    )
    assert_same_rows(actual_df, expected)


def test_connected_components_handles_path_and_star_graphs(spark):
    path_nodes = Random(5).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(200, 500)),
        (900, 900),
    ]
    components_df = connected_components(
        make_df(spark, "a long, b long", edges * 2), "a", "b"
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 501)
    ]
    assert_same_rows(components_df, expected)


def test_bursts_span_day_boundaries_and_split_when_gap_is_exceeded(spark, as_if_large):
    gap, rng = timedelta(minutes=5), Random(6)
    intervals = [gap] * 700 + rng.choices(
        [gap / 3, gap, gap + timedelta(microseconds=1)], k=900
    )
    bursts = [[NOON]]
    for interval in intervals:
        ts = bursts[-1][-1] + interval
        if interval > gap:
            bursts.append([])
        bursts[-1].append(ts)
    events_df = make_df(
        spark, "at timestamp_ntz", [(ts,) for burst in bursts for ts in burst]
    )
    assert_same_rows(
        merge_slices_into_bursts(aggregate_time_slices(events_df, "at", gap), gap),
        [(burst[0], burst[-1], len(burst)) for burst in bursts],
    )


def test_tied_values_get_mean_rank(spark, as_if_large):
    df = make_df(
        spark, "id bigint, value double", list(enumerate([5.0, 1.0, 5.0, 9.0]))
    )
    ranked_df = with_mean_rank(df, [], "value", "rank", spread_by=["id"]).select(
        "id", "rank"
    )
    assert_same_rows(ranked_df, enumerate([2.5, 1.0, 2.5, 4.0]))

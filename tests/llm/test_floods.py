"""Test that results stay correct and partitions balanced when one row makes up half a table."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from filmstrata.llm.floods import find_skewed_keys
from filmstrata.llm.katz import train_katz
from filmstrata.llm.line_dedup import drop_repeated_lines
from filmstrata.llm.lm_scoring import score_documents
from filmstrata.llm.packing import pack_chunks
from filmstrata.llm.quality import CoTrainingConfig, drop_low_quality
from filmstrata.llm.simhash import near_duplicate_groups
from filmstrata.llm.vector_search import build_index, top_k
from tests.comparing import assert_same_rows
from tests.llm.texts import generate_text
from tests.rows import make_df

DUPLICATE_COUNT = 1200
BOILERPLATE_LINE = "All rights are reserved here"
TEXTS = {id: generate_text(Random(id), 30) for id in range(DUPLICATE_COUNT)}

parametrize_duplicate_id = pytest.mark.parametrize("flood_id", [-1, None])


@pytest.fixture
def flooded(spark, as_if_large, tmp_path):
    """Return a function that writes rows, plus many copies of an extra row, evenly to 8 files."""

    def write_skewed_table(rows, duplicate_row, schema="doc_id bigint, text string"):
        df = make_df(spark, schema, [*rows, *[duplicate_row] * DUPLICATE_COUNT])
        df.repartition(8).write.parquet(str(tmp_path / "flooded"))
        return spark.read.parquet(str(tmp_path / "flooded"))

    return write_skewed_table


def assert_no_skew(df):
    """Assert that every partition has fewer than DUPLICATE_COUNT rows, and return the rows."""
    rows = df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < DUPLICATE_COUNT
    return [row[:-1] for row in rows]


@parametrize_duplicate_id
def test_shared_id_with_distinct_texts_is_not_a_skewed_key(flooded, flood_id):
    docs = flooded(
        [(flood_id, text) for text in TEXTS.values()], (flood_id, BOILERPLATE_LINE)
    )
    assert len(find_skewed_keys(docs)) == 1
    assert not find_skewed_keys(docs.filter(col("text") != BOILERPLATE_LINE))


@parametrize_duplicate_id
def test_line_dedup_drops_same_lines_from_duplicate_rows(flooded, flood_id):
    rows = [*TEXTS.items(), (5000, BOILERPLATE_LINE), (5001, BOILERPLATE_LINE)]
    deduplicated = drop_repeated_lines(
        flooded(rows, (flood_id, f"own\n{BOILERPLATE_LINE}"))
    )
    expected = [
        *TEXTS.items(),
        (5000, ""),
        (5001, BOILERPLATE_LINE),
        *[(flood_id, "own")] * DUPLICATE_COUNT,
    ]
    assert_same_rows(assert_no_skew(deduplicated), expected)


@pytest.mark.parametrize("is_good", [True, False])
def test_quality_filter_keeps_or_drops_all_duplicate_rows(spark, flooded, is_good):
    # The spam text is synthetic.
    rows = [(id, text if id % 4 else "BUY!!! " * 30) for id, text in TEXTS.items()]
    labels = make_df(
        spark, "doc_id bigint, quality int", [(id, min(id % 4, 1)) for id in range(200)]
    )
    duplicate_row = (None, rows[is_good][1])
    filtered = drop_low_quality(
        flooded(rows, duplicate_row), labels, CoTrainingConfig((), rounds=0)
    )
    expected = [row for row in rows if row[0] % 4] + [
        duplicate_row
    ] * DUPLICATE_COUNT * is_good
    assert_same_rows(assert_no_skew(filtered), expected)


def test_duplicate_rows_share_a_near_duplicate_group(flooded):
    groups = near_duplicate_groups(flooded(TEXTS.items(), (5000, TEXTS[7]))).drop(
        "fingerprint"
    )
    assert_same_rows(
        assert_no_skew(groups), [*zip(TEXTS, TEXTS), *[(5000, 7)] * DUPLICATE_COUNT]
    )


@parametrize_duplicate_id
def test_duplicate_rows_get_same_score_as_single_row(flooded, flood_id):
    docs = flooded(TEXTS.items(), (flood_id, TEXTS[7]))
    model = train_katz(docs, shards=8)
    scores_by_id = {
        row.doc_id: tuple(row)
        for row in score_documents(docs.distinct(), model).collect()
    }
    expected = [scores_by_id[id] for id in [*TEXTS, *[flood_id] * DUPLICATE_COUNT]]
    assert_same_rows(assert_no_skew(score_documents(docs, model)), expected)


@parametrize_duplicate_id
def test_packing_assigns_unique_positions_to_duplicate_rows(flooded, flood_id):
    schema = "doc_id bigint, piece int, length bigint"
    packed = pack_chunks(
        flooded([(id, 0, 5) for id in TEXTS], (flood_id, 0, 5), schema), 10
    )
    positions = [
        (sequence, offset) for sequence in range(DUPLICATE_COUNT) for offset in (0, 5)
    ]
    assert_same_rows(assert_no_skew(packed.select("sequence_id", "offset")), positions)


def test_duplicate_vectors_do_not_create_oversized_trees(flooded):
    rows = [(id, [float(id), 1.0]) for id in TEXTS]
    vectors = flooded(
        rows, (5000, [1198.5, 0.0]), "vec_id bigint, embedding array<double>"
    )
    index = build_index(vectors, tree_size=200)
    assert (
        max(size for _, size in index.entries.groupBy("tree").count().collect()) < 400
    )
    hits = top_k(index, vectors.filter("vec_id = 4"), 4).select(
        "rank", "vec_id", "score"
    )
    assert_same_rows(
        hits, [(1, 1199, 4797.0), *((rank, 5000, 4794.0) for rank in (2, 3, 4))]
    )

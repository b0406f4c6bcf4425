"""Test M-tree search against brute-force search."""

import numpy as np
import pytest

from filmstrata.llm import queries
from filmstrata.llm.mtree import MTree
from filmstrata.llm.vector_search import build_index, top_k
from tests.comparing import assert_same_rows
from tests.llm.texts import run_reference_query, with_extra_columns
from tests.rows import make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_nearest_embeddings_query_matches_reference_sql(spark, sample):
    result_df = queries.nearest_embeddings(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result_df, run_reference_query(sample, "nearest_embeddings"))


@pytest.mark.parametrize("page_size", [2, 5, 32])
@pytest.mark.parametrize("spread", [1, 1000], ids=["many ties", "few ties"])
def test_mtree_returns_top_k_and_breaks_ties_by_row_index(page_size, spread):
    rng = np.random.default_rng(page_size)
    vectors, query_vectors = (
        rng.integers(-spread, spread + 1, (n, 3)) * 1.0 for n in (700, 200)
    )
    hits = MTree.build(vectors, page_size).search(
        query_vectors, 7, np.zeros((200, 2), int)
    )
    assert (
        hits.rows == np.argsort(-query_vectors @ vectors.T, kind="stable")[:, :7]
    ).all()


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 32))[rng.integers(40, size=4000)]
    vectors += rng.normal(scale=0.05, size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = MTree.build(vectors, 16).search(vectors[:100], 5, np.zeros((100, 2), int))
    assert (hits.rows == np.argsort(-vectors[:100] @ vectors.T)[:, :5]).all()
    assert hits.computed < 0.2 * 100 * len(vectors)


def test_top_k_is_exact_across_trees_and_blocks_with_edge_case_rows(spark, as_if_large):
    matrix = np.random.default_rng(1).integers(-3, 4, (150, 4)) * 1.0
    matrix[50:100] = matrix[0]
    valid_rows = [
        *enumerate(matrix.tolist()),
        (5, matrix[5].tolist()),
        (200, []),
        (201, [9.0]),
    ]
    invalid_embeddings = [None, [1.0, None], [float("nan")] * 4, [float("-inf")] * 4]
    rows = [*valid_rows, *enumerate(invalid_embeddings, 300), (None, [9.0] * 4)]
    vectors_df = with_extra_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "tree", "score", "rank", "row_hash"
    )

    expected = []
    for query_id, query in dict(valid_rows).items():
        scores = [
            (-sum(map(float.__mul__, query, v)), id)
            for id, v in valid_rows
            if id != query_id
        ]
        top_matches = enumerate(sorted(scores)[:3], 1)
        expected += [
            (query_id, rank, id, float(-score)) for rank, (score, id) in top_matches
        ]
    index = build_index(vectors_df, tree_size=40, page_size=4)
    assert_same_rows(top_k(index, vectors_df, 3, block_size=100), expected)


def test_top_k_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [0.0]), (2, [0.0])])
    index = build_index(vectors_df)
    empty_df = vectors_df.limit(0)
    assert_same_rows(top_k(index, vectors_df, 5), [(1, 1, 2, 0.0), (2, 1, 1, 0.0)])
    assert top_k(index, vectors_df, 5, skip_own_id=False).count() == 4
    assert top_k(index, empty_df, 5).isEmpty()
    assert top_k(build_index(empty_df), vectors_df, 5).isEmpty()

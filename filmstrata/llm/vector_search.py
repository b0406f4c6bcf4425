"""Exact top-k inner product search over a forest of M-trees.

The input is a DataFrame with an integer `vec_id` and an `embedding`. Vectors are hash-partitioned
into trees of bounded size so that duplicates are evenly distributed, even if they share an id.
Each block of queries searches every tree, and the top hits from all trees are merged.

Rows with a null id, a null vector, or a null or non-finite component are skipped. Vectors of
different lengths are zero-padded. Other columns are dropped.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from filmstrata.llm.floods import find_skewed_hashes, row_position_hash
from filmstrata.llm.mtree import NO_ENTRY, MTree
from filmstrata.workspace import materialize_to_parquet

_ENTRY_SCHEMA = (
    "tree bigint, page bigint, slot bigint, row bigint, child bigint, radius double, "
    "parent_distance double, vec_id bigint, embedding array<double>"
)
_HIT_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score double"
_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class VectorIndex:
    """A materialized index of `trees` M-trees, with one row per page entry."""

    entries: DataFrame
    trees: int


def build_index(
    vectors: DataFrame, *, tree_size: int = 8192, page_size: int = 32
) -> VectorIndex:
    """Index all vectors in trees of about `tree_size` vectors with `page_size` entries per page."""
    if page_size < 2:
        raise ValueError("a page needs at least two entries")
    valid_vectors = _filter_valid_vectors(vectors)
    if find_skewed_hashes(vectors, xxhash64("vec_id")):
        valid_vectors = materialize_to_parquet(valid_vectors).withColumn(
            "row_hash", row_position_hash()
        )
    num_trees = _num_partitions(valid_vectors, tree_size)
    partitioned = valid_vectors.withColumn(
        "tree", pmod("row_hash", lit(num_trees))
    ).repartition(num_trees, "tree")
    entries = partitioned.groupBy("tree").applyInArrow(
        lambda group: _build_tree_entries(group, page_size), _ENTRY_SCHEMA
    )
    return VectorIndex(materialize_to_parquet(entries), num_trees)


def top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_size: int = 8192,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's top `k` hits.

    Hits are ranked by inner product, with ties broken by the smaller id. A query with fewer than
    `k` candidates returns them all. Duplicate candidates are kept; queries are deduplicated. Scores
    are computed in double precision, so they are exact for integers up to 2**53.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries = _filter_valid_vectors(queries).distinct()
    num_blocks = _num_partitions(valid_queries, block_size)
    valid_queries = valid_queries.withColumn("block", pmod("row_hash", lit(num_blocks)))
    cogroup_inputs = (
        index.entries.withColumn("block", _explode_range(num_blocks)),
        valid_queries.withColumn("tree", _explode_range(index.trees)),
    )
    # Cost depends on (tree, block) pairs, not data size, so Spark must not coalesce the partitions.
    num_partitions = min(
        2 * index.trees * num_blocks,
        64 * queries.sparkSession.sparkContext.defaultParallelism,
    )
    group_keys = ("tree", "block")
    left, right = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in cogroup_inputs
    )
    hits = left.cogroup(right).applyInArrow(
        partial(_search_tree, k, skip_own_id), _HIT_SCHEMA
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    return (
        hits.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return typed_vectors.filter(col("vec_id").isNotNull() & is_finite).withColumn(
        "row_hash", xxhash64("vec_id", "embedding")
    )


def _num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, -(-df.count() // rows_per_partition))


def _explode_range(stop: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(stop - 1)))


def _to_matrix(embeddings: pa.ChunkedArray, dim: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `dim` (default: the maximum length)."""
    list_array = embeddings.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), max(lengths.max(), dim or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :dim]


def _build_tree_entries(vectors: pa.Table, page_size: int) -> pa.Table:
    vectors = vectors.sort_by([("vec_id", "ascending"), ("row_hash", "ascending")])
    tree = MTree.build(_to_matrix(vectors["embedding"]), page_size)
    page_idx, slot_idx = occupied = np.nonzero(tree.rows != NO_ENTRY)
    entry_vectors = vectors.take(tree.rows[occupied])
    return pa.table(
        {
            "tree": entry_vectors["tree"],
            "page": page_idx,
            "slot": slot_idx,
            "row": tree.rows[occupied],
            "child": tree.children[occupied],
            "radius": tree.radii[occupied],
            "parent_distance": tree.parent_distances[occupied],
            "vec_id": entry_vectors["vec_id"],
            "embedding": entry_vectors["embedding"].cast(
                pa.list_(pa.field("element", pa.float64()))
            ),
        }
    )


def _load_tree(entries: pa.Table) -> tuple[MTree, np.ndarray]:
    """Deserialize `_build_tree_entries` output into a tree and the sorted ids of its rows."""
    leaves = entries.filter(entries["child"].to_numpy() == NO_ENTRY).sort_by("row")
    page_idx = entries["page"].to_numpy()
    slot_idx = entries["slot"].to_numpy()

    def to_page_matrix(col_name: str) -> np.ndarray:
        values = entries[col_name].to_numpy()
        matrix = np.full(
            (page_idx.max() + 1, slot_idx.max() + 1), NO_ENTRY, values.dtype
        )
        matrix[page_idx, slot_idx] = values
        return matrix

    page_matrices = map(to_page_matrix, ("row", "child", "radius", "parent_distance"))
    return (
        MTree(_to_matrix(leaves["embedding"]), *page_matrices),
        leaves["vec_id"].to_numpy(),
    )


def _search_tree(
    k: int, skip_own_id: bool, entries: pa.Table, queries: pa.Table
) -> pa.Table:
    hit_rows = np.full((len(queries), k), NO_ENTRY)
    scores = np.zeros((len(queries), k))
    vec_ids, query_ids = np.empty(0, np.int64), queries["vec_id"].to_numpy()
    if len(entries) and len(queries):
        tree, vec_ids = _load_tree(entries)
        query_matrix = _to_matrix(queries["embedding"], tree.vectors.shape[1])
        own_id_ranges = np.column_stack(
            [np.searchsorted(vec_ids, query_ids, side) for side in ("left", "right")]
        )
        excluded_ranges = own_id_ranges if skip_own_id else np.zeros_like(own_id_ranges)
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            result = tree.search(query_matrix[batch], k, excluded_ranges[batch])
            hit_rows[batch], scores[batch] = result.rows, result.scores
    query_idx, _ = hit_idx = np.nonzero(hit_rows != NO_ENTRY)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "query_hash": queries["row_hash"].to_numpy()[query_idx],
            "vec_id": vec_ids[hit_rows[hit_idx]],
            "score": scores[hit_idx],
        }
    )

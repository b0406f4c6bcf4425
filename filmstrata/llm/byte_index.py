"""Find all 64-bit fingerprints within a small Hamming distance of each other.

Two fingerprints that differ in at most d bits share at least 8 - d bytes at the same positions.
An inverted index maps each position and byte to a posting list of fingerprints. Pairs in the same
list that share enough bytes become candidates and are verified by exact Hamming distance.

A posting list too large for one task is intersected with the lists of later positions. A pair's
k-th shared byte (zero-based) is at position d + k or lower, so the pair still shares some list.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from filmstrata.llm.ragged import batch_ranges
from filmstrata.operators.joins import Lookup
from filmstrata.workspace import materialize_to_parquet

MAX_POSTING_LIST_SIZE = 4096

_FINGERPRINT_BYTES = 8
_POSTING_KEY = ["positions", "bytes"]
_ENTRIES_PER_BATCH = 1 << 14


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return edges (`left`, `right`) spanning the connected components of the near-pair graph.

    `fingerprints` must be unique on `fingerprint`. The full set of pairs is never materialized: a
    task emits at most one edge per input entry. `max_list_size` affects performance only.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("the bit distance must be between 0 and 7")
    posting_lists = (
        _build_postings(fingerprints, max_distance, max_list_size)
        .groupBy(*_POSTING_KEY, "tile")
        .agg(collect_list("fingerprint").alias("entries"))
        .filter(size("entries") > 1)
        .select("entries")
    )
    return posting_lists.mapInArrow(
        partial(_find_edges_in_batches, max_distance), "left bigint, right bigint"
    )


def _build_postings(
    fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Build the inverted index. `positions` is a byte mask and `bytes` the masked fingerprint."""
    oversized = fingerprints.select(
        "fingerprint", lit(0).cast("bigint").alias("positions"), lit(-1).alias("last")
    )
    index_parts = []
    for depth in range(_FINGERPRINT_BYTES - max_distance):
        postings = _extend_posting_keys(oversized, max_distance + depth)
        sizes = postings.groupBy(*_POSTING_KEY).agg(count("*").alias("size"))
        oversized_keys = Lookup(sizes.filter(col("size") > max_list_size), _POSTING_KEY)
        if oversized_keys.is_empty():
            index_parts.append(postings)
            break
        with_sizes = materialize_to_parquet(
            oversized_keys.join(postings, "left", spread_by=["fingerprint"])
        )
        index_parts.append(with_sizes.filter(col("size").isNull()))
        oversized = with_sizes.filter(col("size").isNotNull())
    else:
        index_parts.append(_tile_oversized_lists(oversized, max_list_size))
    return reduce(
        DataFrame.union,
        (part.select(*_POSTING_KEY, "tile", "fingerprint") for part in index_parts),
    )


def _extend_posting_keys(postings: DataFrame, max_position: int) -> DataFrame:
    position = explode(sequence(col("last") + 1, lit(max_position)))
    return (
        postings.select("fingerprint", "positions", position.alias("last"))
        .withColumn("positions", expr("positions | shiftleft(255L, 8 * last)"))
        .withColumn("bytes", expr("fingerprint & positions"))
        .withColumn("tile", lit(0).cast("bigint"))
    )


def _tile_oversized_lists(oversized: DataFrame, max_list_size: int) -> DataFrame:
    """Split lists in which every pair is a candidate into blocks, with one tile per block pair."""
    num_blocks = ceil(2 * col("size") / max_list_size)
    block = pmod(xxhash64("fingerprint"), num_blocks)
    other_block = col("other")
    return (
        oversized.withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .filter(block != other_block)
        .withColumn(
            "tile",
            least(block, other_block) * num_blocks + greatest(block, other_block),
        )
    )


def _find_edges_in_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["entries"].value_lengths().to_numpy()
        longest_first = np.argsort(-lengths)
        for start, end in batch_ranges(lengths[longest_first], _ENTRIES_PER_BATCH):
            list_indices = longest_first[start:end]
            entries = batch["entries"].take(list_indices).flatten().to_numpy()
            roots = np.arange(len(entries))
            for left, right in _find_near_pairs(
                entries, lengths[list_indices], max_distance
            ):
                roots = _union_components(roots, left, right)
            has_edge = entries != entries[roots]
            yield pa.record_batch(
                {"left": entries[has_edge], "right": entries[roots[has_edge]]}
            )


def _find_near_pairs(
    entries: np.ndarray, lengths: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of near pairs in concatenated posting lists, sorted longest list first.

    All pairs at the same index offset are compared in one vectorized step. Pairs that cross a list
    boundary are harmless because they are verified like any other.
    """
    for offset in range(1, lengths[0]):
        active = entries[: lengths[lengths > offset].sum()]
        diff_bits = active[:-offset] ^ active[offset:]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        matches = candidates[
            np.bitwise_count(diff_bits[candidates].view(np.uint64)) <= max_distance
        ]
        if len(matches):
            yield matches, matches + offset


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the union-find root of every index after merging each (`left`, `right`) pair."""
    while np.any(roots[left] != roots[right]):
        root_pairs = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, root_pairs[1], root_pairs[0])
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots

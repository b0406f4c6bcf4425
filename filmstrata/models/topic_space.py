"""Matrix operations on Arrow batches for latent semantic analysis and nearest-neighbour search.

Each document is a list of hashed word indices in `features`, and `rarity` holds their IDF weights.
This module is pickled by value, so executors do not need the package installed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


class _TfidfMatrix:
    """Sparse TF-IDF matrix for a batch, with one L2-normalized row per document."""

    def __init__(self, batch: pa.RecordBatch, rarity: np.ndarray):
        self._shape = (batch.num_rows, len(rarity))
        self._rows = batch["features"].value_parent_indices().to_numpy()
        self._features = batch["features"].flatten().to_numpy()
        weights = rarity[self._features]
        norms = np.sqrt(np.bincount(self._rows, weights**2, batch.num_rows))
        self._weights = weights / np.where(norms > 0, norms, 1)[self._rows]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._weights * vector[self._features], self._shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._features, self._weights * vector[self._rows], self._shape[1]
        )


def amplify(
    batches: Iterator[pa.RecordBatch], rarity: np.ndarray, topics: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums for a power iteration: topic weights per used `feature`."""
    partial_sums = np.zeros(topics.shape)
    for batch in batches:
        tfidf = _TfidfMatrix(batch, rarity)
        for topic_sum, topic in zip(partial_sums, topics):
            topic_sum += tfidf.transposed_times(tfidf.times(topic))
    active_features = np.flatnonzero(partial_sums.any(axis=0))
    weights = {
        f"topic_{i}": topic_sum[active_features]
        for i, topic_sum in enumerate(partial_sums)
    }
    yield pa.record_batch({"feature": active_features, **weights})


def locate(
    batches: Iterator[pa.RecordBatch],
    rarity: np.ndarray,
    topics: np.ndarray,
    planes: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Embed each `overview` as a unit `vector`, with one 64-bit LSH signature per hash table."""
    for batch in batches:
        tfidf = _TfidfMatrix(batch, rarity)
        vectors = np.column_stack([tfidf.times(topic) for topic in topics])
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors = vectors / np.where(norms > 0, norms, 1)
        signatures = [
            np.packbits(vectors @ normals > 0).view(">i8") for normals in planes
        ]
        yield pa.record_batch(
            {
                "overview": batch["overview"],
                "vector": _to_list_array(vectors),
                "signatures": _to_list_array(
                    np.column_stack(signatures).astype(np.int64)
                ),
            }
        )


def closest_in_buckets(
    batches: Iterator[pa.RecordBatch], count: int, bucket_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `count` nearest neighbours of each `overview` per bucket, by cosine similarity."""
    for bucket in _iter_overlapping_buckets(batches, bucket_size):
        overview_ids, row_indices = np.unique(bucket["overview"], return_index=True)
        vectors = (
            bucket["vector"]
            .take(row_indices)
            .flatten()
            .to_numpy()
            .reshape(len(overview_ids), -1)
        )
        similarities = vectors @ vectors.T
        np.fill_diagonal(similarities, -np.inf)
        k = min(count, len(overview_ids) - 1)
        top_indices = np.argpartition(-similarities, k)[:, :k]
        yield pa.record_batch(
            {
                "overview": np.repeat(overview_ids, k),
                "other": overview_ids[top_indices].ravel(),
                "similarity": np.take_along_axis(similarities, top_indices, 1)
                .ravel()
                .clip(-1, 1),
            }
        )


def _iter_overlapping_buckets(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield buckets of `size` rows with 50% overlap. The last bucket holds all remaining rows."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= size + size // 2:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size // 2)
    if buffer is not None:
        yield buffer


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


cloudpickle.register_pickle_by_value(sys.modules[__name__])

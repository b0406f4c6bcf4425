"""Feature extraction for the two views used by the quality classifier.

The *content* view covers byte frequencies, word frequencies and repetition. The *metadata* view
covers a page's origin and the statistics a crawl index would record: raw and compressed size, line
length and word length. Each view is a compact byte vector, so the features of a whole corpus can
be materialized and rescanned in every round without reading the text.
"""

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, concat_ws, lit

from filmstrata.llm.documents import empty_if_null, row_key
from filmstrata.llm.ragged import to_bytes_and_offsets

# Features lie in [0, 1] and are quantized to integers from 0 to this value.
FULL_SCALE = 255

_WORD_SLOTS = 60
_REPETITION_MEASURES = 4
_FACT_SLOTS = 128
_LAYOUT_MEASURES = 6
_LAYOUT_BINS = 30
VIEW_DIMENSIONS = {
    "content": 256 + _WORD_SLOTS + _REPETITION_MEASURES,
    "metadata": _FACT_SLOTS + _LAYOUT_MEASURES * _LAYOUT_BINS,
}


def describe(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Return `row_key`, `doc_id` and both views for each row. Null metadata is its own category."""

    @arrow_udf("content binary, metadata binary")
    def extract_views(texts: pa.Array, categories: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        content, metadata = [], []
        for value, row_categories in zip(texts, categories.to_pylist()):
            text = value.as_py()
            word_hashes = np.fromiter(map(zlib.crc32, text.split()), np.uint32)
            layout = _layout_features(
                text, len(word_hashes), len(compressor.compress(text))
            )
            content.append(_content_view(text, word_hashes))
            metadata.append(_metadata_view(row_categories, layout))
        return pa.StructArray.from_arrays(
            [pa.array(content), pa.array(metadata)], list(VIEW_DIMENSIONS)
        )

    categories = (
        concat_ws("=", lit(name), col(name).cast("string")) for name in metadata_columns
    )
    views = extract_views(
        empty_if_null().cast("binary"), array(*categories).cast("array<string>")
    )
    return docs.select(
        row_key().alias("row_key"), "doc_id", views.alias("views")
    ).select("row_key", "doc_id", "views.*")


def view_matrix(encoded: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    """Convert a binary view column to a feature matrix with one row per document."""
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    return to_bytes_and_offsets(encoded)[0].reshape(-1, VIEW_DIMENSIONS[view])


def _content_view(text: bytes, word_hashes: np.ndarray) -> bytes:
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    bucket_counts = np.bincount(word_hashes % _WORD_SLOTS, minlength=_WORD_SLOTS)
    bigrams = word_hashes[:-1] * np.uint32(31) + word_hashes[1:]
    repeats = [
        _count_adjacent_repeats(word_hashes),
        _count_adjacent_repeats(np.sort(word_hashes)),
        _count_adjacent_repeats(np.sort(bigrams)),
        bucket_counts.max(),
    ]
    word_freqs = np.append(bucket_counts, repeats) / max(len(word_hashes), 1)
    features = np.sqrt(np.append(byte_freqs, word_freqs))
    return np.rint(features * FULL_SCALE).astype(np.uint8).tobytes()


def _count_adjacent_repeats(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])


def _layout_features(text: bytes, n_words: int, compressed_size: int) -> list[float]:
    """Return log-scaled layout metrics. Short pages compress less, so get separate features."""
    size = len(text) + 1
    line_length = size / (text.count(b"\n") + 1)
    word_length = size / (n_words + 1)
    compression = 4 * math.log2(2 * size / compressed_size)
    return [
        math.log2(size),
        2 * math.log2(line_length),
        6 * math.log2(word_length),
        *(compression * (size < limit) for limit in (500, 4000, math.inf)),
    ]


def _metadata_view(categories: list[str], layout: list[float]) -> bytes:
    """Feature-hash the categorical values and thermometer-encode the layout metrics."""
    features = bytearray(_FACT_SLOTS)
    for category in categories:
        features[zlib.crc32(category.encode()) % _FACT_SLOTS] = FULL_SCALE
    for metric in layout:
        features += (bytes([FULL_SCALE]) * min(round(metric), _LAYOUT_BINS)).ljust(
            _LAYOUT_BINS, b"\0"
        )
    return bytes(features)

"""Ragged array helpers: Arrow string or list arrays as a flat NumPy array plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array without nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, content = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `values` in a zero-copy Arrow binary array with one element per row."""
    byte_offsets = offsets.astype(np.int64, copy=False) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_row_parts(
    parts: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the binary `parts` selected by each row of `indices`."""
    content, part_offsets = to_bytes_and_offsets(parts.take(indices))
    return to_binary_array(content, part_offsets[offsets])


def batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges of similar total size, each exceeding `limit` by at most one row."""
    offsets = lengths_to_offsets(sizes)
    n_batches = max(1, -(-int(offsets[-1]) // limit))
    starts = np.searchsorted(offsets, np.arange(n_batches) * (offsets[-1] / n_batches))
    return pairwise(sorted({*starts.tolist(), len(sizes)}))


def iter_slices(strings: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of `strings` of up to roughly `max_bytes` each, to bound task memory."""
    sizes = pc.binary_length(strings).to_numpy()
    for start, end in batch_ranges(sizes, max_bytes):
        yield strings[start:end]
        pa.default_memory_pool().release_unused()

"""Array batches: rows whose binary columns each hold a compressed NumPy array.

One row per token would be several times larger than the source text. Instead, each task batches
all tokens for the same `shard` into a single row, and Spark shuffles and stores those rows.
"""

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ArrayBatch = dict[str, np.ndarray | int]

# Header of a serialized array: dtype kind, number of dimensions, row count and column count.
_HEADER_FORMAT = "<cBII"
_ITEM_BYTES = 8


def serialize_array(array: np.ndarray) -> bytes:
    """Serialize a 1-D or 2-D array. Integers are byte-shuffled so small values compress well."""
    kind = array.dtype.kind
    matrix = np.atleast_2d(array).astype(f"<{kind}{_ITEM_BYTES}", order="C", copy=False)
    stream = zstandard.ZstdCompressor(level=1).compressobj(matrix.nbytes)
    parts = [struct.pack(_HEADER_FORMAT, kind.encode(), array.ndim, *matrix.shape)]
    for row in matrix:
        for plane in (
            [row] if kind == "f" else row.view(np.uint8).reshape(-1, _ITEM_BYTES).T
        ):
            parts.append(stream.compress(np.ascontiguousarray(plane)))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def deserialize_array(data: bytes) -> np.ndarray:
    """Deserialize the output of `serialize_array` into an array with a 64-bit dtype."""
    kind, ndim, n_rows, n_cols = struct.unpack_from(_HEADER_FORMAT, data)
    content = np.frombuffer(
        zstandard.decompress(data[struct.calcsize(_HEADER_FORMAT) :]), np.uint8
    )
    if kind != b"f":
        planes = content.reshape(n_rows, _ITEM_BYTES, n_cols)
        content = np.stack(
            [planes[:, byte] for byte in range(_ITEM_BYTES)], axis=2
        ).ravel()
    matrix = content.view(f"<{kind.decode()}{_ITEM_BYTES}").reshape(n_rows, n_cols)
    return matrix if ndim == 2 else matrix[0]


def make_array_batches(
    df: DataFrame,
    build: Callable[[Iterator[pa.RecordBatch]], Iterable[ArrayBatch]],
    *output_columns: str,
) -> DataFrame:
    """Apply `build` to each partition and serialize `output_columns` of the batches it yields."""
    schema = StructType()
    for name in output_columns:
        schema.add(name, "integer" if name == "shard" else "binary")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in build(record_batches):
            values = [
                [batch[name] if name == "shard" else serialize_array(batch[name])]
                for name in output_columns
            ]
            yield pa.record_batch(values, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_array_batches(
    df: DataFrame,
    transform: Callable[[Iterator[ArrayBatch]], Iterable[ArrayBatch]],
    *output_columns: str,
) -> DataFrame:
    """Apply `transform` to each partition's array batches, deserializing them one at a time."""
    return make_array_batches(
        df, lambda batches: transform(_deserialize_batches(batches)), *output_columns
    )


def array_batches_to_rows(
    df: DataFrame,
    to_columns: Callable[[ArrayBatch], dict[str, np.ndarray]],
    schema: str,
    transform: Callable[[Iterator[ArrayBatch]], Iterable[ArrayBatch]] = iter,
) -> DataFrame:
    """Apply `transform` as in `map_array_batches`, then expand to rows using `to_columns`."""
    return df.mapInArrow(
        lambda batches: map(
            pa.record_batch, map(to_columns, transform(_deserialize_batches(batches)))
        ),
        schema,
    )


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard with its indices in `shards`, in ascending order."""
    sizes = np.bincount(shards)
    order = np.argsort(shards.astype(np.min_scalar_type(len(sizes))), kind="stable")
    ends = np.cumsum(sizes)
    for shard in np.flatnonzero(sizes).tolist():
        yield shard, order[ends[shard] - sizes[shard] : ends[shard]]


def coalesce_batches(
    batches: Iterable[ArrayBatch], size_field: str, target_size: float = np.inf
) -> Iterator[ArrayBatch]:
    """Concatenate batches, flushing whenever `size_field` reaches `target_size` columns."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += batch[size_field].shape[-1]
        if buffered_size >= target_size:
            yield _concat_batches(buffer)
            buffer, buffered_size = [], 0
    if buffer:
        yield _concat_batches(buffer)


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ArrayBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (row,) = batch.slice(row_index, 1).to_pylist()
            yield {
                name: deserialize_array(value)
                for name, value in row.items()
                if isinstance(value, bytes)
            }


def _concat_batches(batches: list[ArrayBatch]) -> ArrayBatch:
    names = list(batches[0])
    return {
        name: np.concatenate([batch.pop(name) for batch in batches], axis=-1)
        for name in names
    }

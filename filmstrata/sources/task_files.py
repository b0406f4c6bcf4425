"""Executor-side file I/O for operations that Spark's built-in data sources do not support.

Spark generates its own output file names, skips zero-byte files, and reads all Parquet files in a
scan with a single schema. This module is pickled by value, so the package does not need to be
installed on the executors.
"""

import sys
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark import cloudpickle

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each row's `text` to its `path`, and yield the batches without the `text` column.

    Null paths and existing files are skipped. Each file is written atomically, so a retried task
    completes the work of a failed attempt.
    """
    connect = lru_cache(_connect)
    for batch in batches:
        for location, text in zip(batch["path"].to_pylist(), batch["text"]):
            if location is None:
                continue
            fs, path = _resolve_location(location, connect)
            if fs.get_file_info(path).type != pyarrow.fs.FileType.NotFound:
                continue
            parent_dir = path.rpartition("/")[0]
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
            fs.create_dir(parent_dir)
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.as_buffer())
            fs.move(temp_path, path)
        yield batch.drop_columns("text")


def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively list the `path`, `size` and `modified` of non-hidden files under each `folder`.

    Immediate subdirectories named in `skipped` are excluded.
    """
    connect = lru_cache(_connect)
    for batch in batches:
        for location, excluded in zip(
            batch["folder"].to_pylist(), batch["skipped"].to_pylist()
        ):
            fs, root = _resolve_location(location, connect)
            if files := list(_walk_files(fs, root, excluded)):
                yield pa.record_batch(
                    {
                        "path": [location + file.path[len(root) :] for file in files],
                        "size": [file.size for file in files],
                        "modified": [file.mtime_ns for file in files],
                    }
                )


def read_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a `layout` column describing the footer schema of each Parquet file in `path`."""
    connect = lru_cache(_connect)
    for batch in batches:
        layouts = []
        for location in batch["path"].to_pylist():
            fs, path = _resolve_location(location, connect)
            schema = pyarrow.parquet.read_metadata(path, filesystem=fs).schema
            columns = (
                f"{col.path} {col.physical_type} {col.logical_type}" for col in schema
            )
            layouts.append(", ".join(sorted(columns)))
        yield batch.append_column("layout", pa.array(layouts, pa.string()))


def _walk_files(
    fs: pyarrow.fs.FileSystem, directory: str, excluded: list[str]
) -> Iterator[pyarrow.fs.FileInfo]:
    for entry in fs.get_file_info(pyarrow.fs.FileSelector(directory)):
        if entry.base_name.startswith(("_", ".")) or entry.base_name in excluded:
            continue
        yield from [entry] if entry.is_file else _walk_files(fs, entry.path, [])


def _resolve_location(
    location: str, connect: Callable
) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path (not URL-encoded) to an Arrow filesystem and path."""
    scheme, _, rest = location.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    fs, base_path = connect(scheme, authority)
    return fs, f"{base_path}/{path}"


def _connect(scheme: str, authority: str) -> tuple[pyarrow.fs.FileSystem, str]:
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)
    return fs, base_path.rstrip("/")


cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Basic file operations on any file system that Spark is configured to use."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Object stores implement rename as a copy, so a folder's files are renamed concurrently.
_MAX_CONCURRENT_RENAMES = 32


class FileSystemClient:
    """A wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def children(self, folder: str) -> list[str]:
        """Return the sorted names in `folder`, or an empty list if it is missing or a file."""
        path = self._path(folder)
        if not self._system.isDirectory(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(path)
        )

    def visible_children(self, folder: str) -> list[str]:
        """Return the names in `folder`, excluding hidden entries that Spark readers ignore."""
        return [
            name for name in self.children(folder) if not name.startswith(("_", "."))
        ]

    def read_text(self, path: str) -> str | None:
        """Read a small text file, or return None if it is missing."""
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def move(self, source: str, target: str) -> None:
        """Move `source` if it exists, merging folder contents into an existing `target`."""
        if self.exists(target):
            names = self.children(source)
            with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
                futures = [
                    pool.submit(self.move, f"{source}/{n}", f"{target}/{n}")
                    for n in names
                ]
            for future in futures:
                future.result()
        elif self.exists(source):
            self.make_folder(target.rpartition("/")[0])
            self.rename(source, target)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new folder under `parent`, deleted on success and kept for recovery on error."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(folder)
        yield folder
        self._system.delete(self._path(folder), True)

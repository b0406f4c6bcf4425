"""Read raw Bronze files as rows of `source_file`, `line_no` and `line_text`."""

import re
from collections.abc import Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    encode,
    format_string,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    split,
    substr,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from filmstrata.operators.bounded import collect_at_most
from filmstrata.operators.joins import Lookup
from filmstrata.rules import LISTING_PREFIX, LISTING_SUFFIX
from filmstrata.schemas import BRONZE_LINES, BRONZE_RECORD
from filmstrata.sources import task_files
from filmstrata.sources.files import FileSystemClient
from filmstrata.sources.parquet import (
    BATCH_BYTES,
    empty_frame,
    stream_binary_files,
    write_new,
)
from filmstrata.workspace import materialize, generate_unique_name

WHOLE_FILE_BYTES = 8 << 20

_FILE_COUNT_THRESHOLD = 5_000
_MAX_FOLDERS = 100_000
_LISTING_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*{LISTING_SUFFIX}",
}
_SINGLE_BYTE_ENCODING = "ISO-8859-1"
_SCHEME_AND_HOST_PATTERN = "^[^/]*(//[^/]*)?"
_DATE_PARTITION_PATTERN = r"\w+=\d+"
_FOLDER_LISTING_SCHEMA = pa.schema(
    {"folder": pa.string(), "skipped": pa.list_(pa.string())}
)
_FILE_LISTING_SCHEMA = "path string, size bigint, modified bigint"


class BronzeSource(Protocol):
    """A source of Bronze files for the Silver load."""

    prefix: str

    def listing(self, source_files: DataFrame | None = None) -> DataFrame:
        """Return `source_file`, `revision` and `has_no_bytes` for each file.

        Limited to `source_files` if given. The revision changes whenever the file does.
        """

    def lines(self, source_files: DataFrame | None = None) -> DataFrame:
        """Return the lines of all files, or only of `source_files` (unique on `source_file`)."""


class BronzeLines:
    """A Bronze source backed by a DataFrame of lines. File revisions are unknown."""

    prefix = LISTING_PREFIX

    def __init__(self, lines: DataFrame):
        self._lines = lines

    def listing(self, source_files: DataFrame | None = None) -> DataFrame:
        files = self._lines.select("source_file").distinct()
        if source_files is not None:
            files = files.join(source_files, "source_file", "left_semi")
        return files.selectExpr(
            "*", "string(NULL) AS revision", "false AS has_no_bytes"
        )

    def lines(self, source_files: DataFrame | None = None) -> DataFrame:
        return (
            self._lines
            if source_files is None
            else _filter_to_files(self._lines, _build_file_lookup(source_files))
        )


class BronzeFolder:
    """A Bronze source backed by the NDJSON files in the listing's Bronze folder.

    A file's `source_file` is its object key: the listing prefix plus its path relative to the
    folder. Files larger than `whole_file_bytes` are split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
        prefix: str = LISTING_PREFIX,
    ):
        self.prefix = prefix
        self._spark = spark
        self._files = FileSystemClient(spark, folder)
        self.folder = self._files.qualified(folder)
        self._whole_file_bytes = whole_file_bytes
        self._reports = f"{self.folder}/_reports/runs"

    def write(self, files: DataFrame) -> DataFrame:
        """Write each row's `text` to the relative path in `name`, skipping existing files.

        Executors write directly to the final paths; rows without a name produce no file.
        The remaining columns and each file's `path` are saved under `_reports` and returned.
        """
        with_paths = files.withColumn(
            "path", concat(lit(f"{self.folder}/"), "name")
        ).drop("name")
        report = with_paths.mapInArrow(
            task_files.write_texts, with_paths.drop("text").schema
        )
        return write_new(report, f"{self._reports}/{generate_unique_name('ingest')}")

    def reports(self, schema: StructType) -> DataFrame | None:
        """Read all reports saved by `write` using `schema`, or return None if there are none."""
        if not self._files.exists(self._reports):
            return None
        return self._spark.read.schema(schema).parquet(
            self._reports, recursiveFileLookup=True
        )

    def records(self) -> DataFrame:
        """Parse the files written by the ingest job, failing on any malformed line."""
        reader = (
            self._reader().schema(BRONZE_RECORD).options(lineSep="\n", mode="FAILFAST")
        )
        return reader.json(self.folder)

    def listing(self, source_files: DataFrame | None = None) -> DataFrame:
        """List files on the executors, pruning to the day partitions of `source_files` if given."""
        if source_files is None:
            folder_rows = list(self._day_folders(self.folder))
        else:
            folder_rows = [
                {"folder": path.rstrip("/"), "skipped": []}
                for path in self._folders_of(source_files)
            ]
        folders = self._spark.createDataFrame(
            pa.Table.from_pylist(folder_rows, _FOLDER_LISTING_SCHEMA)
        )
        file_statuses = folders.mapInArrow(task_files.list_files, _FILE_LISTING_SCHEMA)
        relative_path = substr("path", lit(len(self.folder) + 2))
        files = file_statuses.filter(relative_path.endswith(LISTING_SUFFIX)).select(
            concat(lit(self.prefix), relative_path).alias("source_file"),
            format_string("%020d-%d", "modified", "size").alias("revision"),
            (col("size") == 0).alias("has_no_bytes"),
        )
        if source_files is not None:
            files = files.join(source_files, "source_file", "left_semi")
        return materialize(files)

    def new_names(self) -> DataFrame:
        """Stream the `source_file` of each new file."""
        return self._new_files().select(self._source_file())

    def new_lines(self) -> DataFrame:
        """Stream the lines of each new file. `line_no` is null for large files."""
        is_large = col("_metadata.file_size") > self._whole_file_bytes
        numbered = self._split_into_lines(self._new_files().filter(~is_large))
        reader = self._spark.readStream.options(
            **_LISTING_OPTIONS, maxBytesPerTrigger=BATCH_BYTES
        )
        large_file_lines = reader.text(self.folder, lineSep="\n").filter(is_large)
        unnumbered = large_file_lines.select(
            self._source_file(), col("value").alias("line_text")
        )
        return numbered.unionByName(unnumbered, allowMissingColumns=True)

    def lines(self, source_files: DataFrame | None = None) -> DataFrame:
        if source_files is None:
            return self._lines_in([self.folder], lit(True))
        lookup = _build_file_lookup(source_files)
        # Push a short list down as a path filter so other files in the partition are not opened.
        keys = [key for (key,) in lookup.table.take(_FILE_COUNT_THRESHOLD + 1)]
        file_filter = (
            self._source_file().isin(keys)
            if len(keys) <= _FILE_COUNT_THRESHOLD
            else lit(True)
        )
        return _filter_to_files(
            self._lines_in(self._folders_of(lookup.table), file_filter), lookup
        )

    def _lines_in(self, folders: Sequence[str], file_filter: Column) -> DataFrame:
        if not folders:
            return empty_frame(self._spark, BRONZE_LINES)
        is_large = col("_metadata.file_size") > self._whole_file_bytes
        files = (
            self._reader().format("binaryFile").load(list(folders)).filter(file_filter)
        )
        lines = self._split_into_lines(files.filter(~is_large))
        if files.filter(is_large).isEmpty():
            return lines
        large_file_lines = (
            self._reader()
            .text(list(folders), lineSep="\n")
            .filter(file_filter & is_large)
        )
        return lines.unionByName(self._number_across_blocks(large_file_lines))

    def _new_files(self) -> DataFrame:
        return stream_binary_files(self._spark, self.folder, LISTING_SUFFIX)

    def _day_folders(self, folder: str, max_depth: int = 3) -> Iterator[dict]:
        """Yield each day partition and its ancestors, with child partitions marked `skipped`."""
        children = self._files.children(folder) if max_depth else []
        partitions = [
            name for name in children if re.fullmatch(_DATE_PARTITION_PATTERN, name)
        ]
        yield {"folder": folder, "skipped": partitions}
        for name in partitions:
            yield from self._day_folders(f"{folder}/{name}", max_depth - 1)

    def _folders_of(self, source_files: DataFrame) -> list[str]:
        """Return the day partition paths containing `source_files`, to avoid a full Bronze scan."""
        relative_path = substr("source_file", lit(len(self.prefix) + 1))
        parent = regexp_extract(
            relative_path, f"^((?:{_DATE_PARTITION_PATTERN}/){{0,3}})", 1
        )
        parents = source_files.filter(
            col("source_file").startswith(self.prefix)
        ).select(parent)
        scan_roots = []
        for (path,) in sorted(
            collect_at_most(parents.distinct(), _MAX_FOLDERS, "day folders")
        ):
            if not scan_roots or not path.startswith(scan_roots[-1]):
                scan_roots.append(path)
        return list(
            filter(self._files.exists, (f"{self.folder}/{path}" for path in scan_roots))
        )

    def _split_into_lines(self, files: DataFrame) -> DataFrame:
        """Split small files into numbered lines. Reading each file whole avoids a shuffle."""
        # Splitting would mask invalid UTF-8, so use a single-byte encoding for those files.
        content = col("content").cast("string")
        is_utf8 = col("is_utf8")
        text = when(is_utf8, content).otherwise(
            decode("content", _SINGLE_BYTE_ENCODING)
        )
        lines = split(regexp_replace(text, r"\A\uFEFF|\n\z", ""), "\n")
        raw_line = encode("line", _SINGLE_BYTE_ENCODING).cast("string")
        return (
            files.withColumn("is_utf8", is_valid_utf8(content))
            .select(
                self._source_file(), is_utf8, posexplode(lines).alias("place", "line")
            )
            .select(
                "source_file",
                (col("place") + 1).cast("bigint").alias("line_no"),
                when(is_utf8, col("line")).otherwise(raw_line).alias("line_text"),
            )
        )

    def _number_across_blocks(self, raw_lines: DataFrame) -> DataFrame:
        """Number lines in files split across tasks, offset by the line count of earlier blocks."""
        lines = raw_lines.select(
            self._source_file(),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line_text"),
        )
        running_total = F.sum("count").over(
            Window.partitionBy("source_file").orderBy("block")
        )
        blocks = lines.groupBy("source_file", "block").count()
        blocks = blocks.withColumn("earlier", running_total - col("count"))
        block_window = Window.partitionBy("source_file", "block").orderBy("read_order")
        line_no = col("earlier") + row_number().over(block_window)
        return lines.join(blocks, ["source_file", "block"]).select(
            "source_file", line_no.alias("line_no"), "line_text"
        )

    def _reader(self) -> DataFrameReader:
        return self._spark.read.options(**_LISTING_OPTIONS)

    def _source_file(self) -> Column:
        # Spark reports the path as a URI, where "+" is literal and must not decode to a space.
        path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
        root = re.sub(_SCHEME_AND_HOST_PATTERN, "", self.folder)
        relative_path = substr(
            regexp_replace(path, _SCHEME_AND_HOST_PATTERN, ""), lit(len(root) + 2)
        )
        return concat(lit(self.prefix), relative_path).alias("source_file")


def _build_file_lookup(source_files: DataFrame) -> Lookup:
    return Lookup(source_files.select("source_file"), ["source_file"])


def _filter_to_files(lines: DataFrame, lookup: Lookup) -> DataFrame:
    return lookup.join(lines, "left_semi", spread_by=["line_no"])

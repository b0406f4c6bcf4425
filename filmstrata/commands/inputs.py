"""Helpers for validating and reading the input paths passed to commands."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from filmstrata.jobs.bronze_triage import read_records
from filmstrata.plans.bronze import parse_valid_records
from filmstrata.rules import STANDARD_GENRES
from filmstrata.schemas import BRONZE_RECORDS
from filmstrata.sources.bronze_files import BronzeFolder
from filmstrata.sources.dataset import read_genre_names
from filmstrata.sources.files import FileSystemClient
from filmstrata.sources.gold_tables import GOLD_SCHEMAS, GoldTables
from filmstrata.sources.lake import Lake
from filmstrata.sources.parquet import stream_files
from filmstrata.sources.silver_table import SilverTable


def load_genre_names(spark: SparkSession, path: str | None) -> Mapping[int, str]:
    """Load the genre id-to-name mapping from `path`, defaulting to the standard genres."""
    return STANDARD_GENRES if path is None else read_genre_names(spark, path)


def require_silver_table(spark: SparkSession, path: str) -> SilverTable:
    """Return the Silver table, raising if it is missing so a mistyped path is not read as empty."""
    table = SilverTable(spark, path)
    table.require_folder()
    return table


def require_gold_tables(spark: SparkSession, path: str) -> GoldTables:
    """Return the Gold tables, raising if any has not been published."""
    tables = GoldTables(spark, path)
    if tables.published() != list(GOLD_SCHEMAS):
        raise FileNotFoundError(f"{path} does not hold the four Gold tables")
    return tables


def records(spark: SparkSession, bronze_path: str, rejects_path: str) -> DataFrame:
    """Read records from the valid Bronze files and report failed files under `rejects_path`."""
    return read_records(BronzeFolder(spark, bronze_path).lines(), rejects_path)


def read_record_stream(lake: Lake, folder: str | None) -> DataFrame:
    """Stream valid records from the lake's Bronze layer, or Parquet records from another folder."""
    if is_default_folder(lake, folder, lake.bronze.folder):
        return parse_valid_records(lake.bronze.new_lines())
    return stream_files(lake.spark, folder, BRONZE_RECORDS)


def is_default_folder(lake: Lake, folder: str | None, default: str) -> bool:
    """Return whether `folder` is unset or resolves to the lake's `default` folder."""
    return (
        folder is None
        or FileSystemClient(lake.spark, folder).qualified(folder) == default
    )

"""Read the lake's input tables from a dataset folder, where each is a Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata import schemas
from filmstrata.operators.bounded import collect_at_most
from filmstrata.rules import MAX_GENRES
from filmstrata.sources.files import FileSystemClient
from filmstrata.sources.parquet import BATCH_BYTES, stream_files

TABLES = {
    "api_pages": schemas.API_PAGES,
    "bronze_lines": schemas.BRONZE_LINES,
    "bronze_records": schemas.BRONZE_RECORDS,
    "silver_movies": schemas.SILVER,
    "file_events": schemas.FILE_EVENTS,
    "lake_objects": schemas.LAKE_OBJECTS,
    "genre_map": schemas.GENRE_MAP,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of one of `TABLES` within a dataset."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the dataset contains the named table."""
    path = table_path(data_dir, name)
    return FileSystemClient(spark, path).exists(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `TABLES` with its predefined schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read one of `TABLES` as a file stream with its predefined schema."""
    # A streaming source requires a folder or a glob, and this glob also matches a single file.
    folder, _, file_name = table_path(data_dir, name).rpartition("/")
    return stream_files(spark, f"{folder}/{{{file_name}}}", TABLES[name], batch_bytes)


def read_genre_names(spark: SparkSession, path: str) -> dict[int, str]:
    """Read the genre map at `path` into a dict of genre ID to name."""
    genre_map = spark.read.schema(schemas.GENRE_MAP).parquet(path)
    return dict(sorted(collect_at_most(genre_map, MAX_GENRES, "genres")))

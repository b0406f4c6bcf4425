"""Publish and read the Gold tables. The dashboard depends on their table and column names."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from filmstrata import schemas
from filmstrata.sources.catalog import Catalog
from filmstrata.sources.files import FileSystemClient
from filmstrata.sources.parquet import read_or_empty
from filmstrata.sources.silver_table import PartitionRangeSize
from filmstrata.workspace import run_concurrently

GENRE_PERFORMANCE = "gold_performance_genero"
MOVIE_RANKING = "gold_ranking_peliculas"
OVEREXPOSED_MOVIES = "gold_peliculas_sobreexpuestas"
GENRE_TREND = "gold_tendencia_generos"

# An earlier version of the genre table that may still be registered in old deployments.
LEGACY_TABLE = "gold_metricas_por_genero"

GOLD_SCHEMAS = {
    GENRE_PERFORMANCE: schemas.GENRE_PERFORMANCE,
    MOVIE_RANKING: schemas.MOVIE_RANKING,
    OVEREXPOSED_MOVIES: schemas.OVEREXPOSED_MOVIES,
    GENRE_TREND: schemas.GENRE_TREND,
}


class GoldTables:
    """Gold tables, stored as one Parquet folder each under `folder` and registered in `catalog`."""

    def __init__(
        self, spark: SparkSession, folder: str, catalog: Catalog | None = None
    ):
        self.spark = spark
        self._files = FileSystemClient(spark, folder)
        self.folder = self._files.qualified(folder)
        self.catalog = catalog or Catalog(spark)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the files and catalog entries of `tables`. Raises if any write fails."""
        run_concurrently(
            self.spark, [partial(self._publish, *table) for table in tables.items()]
        )

    def published(self) -> list[str]:
        """Return the names of the tables that exist in storage."""
        return [name for name in GOLD_SCHEMAS if self._files.exists(self._path(name))]

    def register(self) -> None:
        """Register any published tables that are missing from the catalog."""
        for name in self.published():
            self.catalog.register(name, self._path(name), GOLD_SCHEMAS[name])

    def read(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame before its first refresh."""
        return read_or_empty(self.spark, self._path(name), GOLD_SCHEMAS[name])

    def row_counts(self) -> DataFrame:
        """Return `table_name` and `row_count` for each Gold table, as read from storage."""
        counts = (
            self.read(name).agg(
                lit(name).alias("table_name"), count("*").alias("row_count")
            )
            for name in GOLD_SCHEMAS
        )
        return reduce(DataFrame.unionByName, counts)

    def silver_version(self) -> str | None:
        """Return the Silver version used by the last completed refresh."""
        return next(iter(self._silver_note()), None)

    def silver_extent(self) -> PartitionRangeSize | None:
        """Return the Silver partition range size recorded by the last completed refresh, if any."""
        match self._silver_note():
            case [_, first_day, size]:
                return PartitionRangeSize(date.fromisoformat(first_day), int(size))
        return None

    def record_silver_version(
        self, version: str | None, range_size: PartitionRangeSize | None = None
    ) -> None:
        """Record the source Silver version. Pass None while the tables are being replaced."""
        marker_lines = [version, *map(str, range_size or ())] if version else []
        if marker_lines != self._silver_note():
            self._files.write_text(
                f"{self.folder}/_SILVER_VERSION", "\n".join(marker_lines)
            )

    def _silver_note(self) -> list[str]:
        return (
            self._files.read_text(f"{self.folder}/_SILVER_VERSION") or ""
        ).splitlines()

    def _publish(self, name: str, df: DataFrame) -> None:
        writer = (
            df.select(*GOLD_SCHEMAS[name].names)
            .write.format("parquet")
            .mode("overwrite")
        )
        writer.option("path", self._path(name)).saveAsTable(self.catalog.name_of(name))
        self.spark.catalog.refreshTable(self.catalog.name_of(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name.removeprefix('gold_')}"

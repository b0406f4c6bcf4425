"""Manage the lake's tables in the Spark catalog."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmstrata.schemas import INT, SILVER, STRING, struct
from filmstrata.sources.files import FileSystemClient
from filmstrata.sources.silver_table import PARTITION_COLUMNS, SilverTable

SILVER_TABLE = "silver_movies"

_PARTITIONED_SILVER_SCHEMA = struct(SILVER, **dict.fromkeys(PARTITION_COLUMNS, STRING))
_DESCRIPTION_SCHEMA = struct(
    table_name=STRING, column_name=STRING, position=INT, data_type=STRING
)


class Catalog:
    """Catalog operations scoped to one database, by default the session's current one.

    A missing database is created, at `location` if given.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str | None = None,
        location: str | None = None,
    ):
        self._spark = spark
        self._database = database
        if database:
            location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
            )

    def name_of(self, table: str) -> str:
        """Return the quoted SQL identifier for `table`, qualified by the database if set."""
        return ".".join(
            _quote_identifier(part) for part in (self._database, table) if part
        )

    def has(self, table: str) -> bool:
        """Return whether `table` is registered."""
        return self._spark.catalog.tableExists(self.name_of(table))

    def drop(self, table: str) -> None:
        """Drop `table` if it is registered."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self.name_of(table)}")

    def register(
        self,
        table: str,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register the Parquet files at `location` as an external table, without modifying them.

        Raises ValueError if `table` is already registered at a different location.
        """
        name = self.name_of(table)
        fs = FileSystemClient(self._spark, location)
        location = fs.qualified(location)
        if self.has(table):
            details = self._spark.sql(f"DESCRIBE EXTENDED {name}").collect()
            existing_location = fs.qualified(
                dict(row[:2] for row in details)["Location"]
            )
            if existing_location != location:
                raise ValueError(
                    f"{name} is registered at {existing_location}, not at {location}"
                )
            return
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self._spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"{partition_clause} LOCATION {_quote_literal(location)}"
        )

    def sync_silver(self, silver: SilverTable) -> DataFrame:
        """Register Silver if needed, sync its partition metadata with storage, and read it."""
        FileSystemClient(self._spark, silver.path).make_folder(silver.path)
        self.register(
            SILVER_TABLE, silver.path, _PARTITIONED_SILVER_SCHEMA, PARTITION_COLUMNS
        )
        name = self.name_of(SILVER_TABLE)
        self._spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        return self._spark.table(name)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, resolving unqualified table names against this database."""
        original_database = self._spark.catalog.currentDatabase()
        self._spark.catalog.setCurrentDatabase(self._database or original_database)
        try:
            return self._spark.sql(statement)
        finally:
            self._spark.catalog.setCurrentDatabase(original_database)

    def describe(self, tables: Sequence[str]) -> DataFrame:
        """Return the catalog's column metadata for `tables`, skipping unregistered ones.

        Partition columns are excluded, and `timestamp_ntz` is reported as `timestamp`.
        """
        column_metadata = []
        for table in filter(self.has, tables):
            columns = (
                self._spark.table(self.name_of(table)).drop(*PARTITION_COLUMNS).dtypes
            )
            for position, (column, data_type) in enumerate(columns, start=1):
                entry = (table, column, position, data_type.removesuffix("_ntz"))
                column_metadata.append(dict(zip(_DESCRIPTION_SCHEMA.names, entry)))
        rows = pa.Table.from_pylist(column_metadata) if column_metadata else []
        return self._spark.createDataFrame(rows, _DESCRIPTION_SCHEMA)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Incrementally maintain a table of the latest record per movie without rescanning Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from filmstrata import schemas
from filmstrata.functions.gates import has_ingestion_timestamp, passes_quality_gate
from filmstrata.functions.times import epoch_micros
from filmstrata.operators.keyed import first_per_key
from filmstrata.plans.cleaning import with_parsed_timestamp
from filmstrata.plans.snapshots import get_latest_snapshots
from filmstrata.sources.keyed_table import KeyedTable
from filmstrata.workspace import materialize

_MOVIE_SCHEMA = schemas.select_fields(
    schemas.SILVER,
    "id",
    "title",
    "popularity",
    "vote_average",
    "vote_count",
    "ingestion_timestamp",
)


class CurrentMovies:
    """An upsert-only table at `path` with one row per movie. Rows are never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _MOVIE_SCHEMA, ["id"])

    def read(self) -> DataFrame:
        """Read the stored movie records."""
        return self._table.read()

    def start_from(self, silver_df: DataFrame) -> None:
        """Seed a new table with each movie's latest Silver row; no-op if already initialized."""
        if self._table.is_new():
            self._table.upsert(get_latest_snapshots(silver_df))

    def merge(self, records_df: DataFrame) -> DataFrame:
        """Upsert Bronze records and return the table with the `action` taken on each movie.

        A record replaces the stored row only if its ingestion timestamp is strictly later, so
        stale and duplicate records have no effect.
        """
        self._table.recover()
        ts = col("ingestion_timestamp")
        valid_df = with_parsed_timestamp(
            records_df.filter(passes_quality_gate())
        ).filter(has_ingestion_timestamp())
        latest_df = first_per_key(
            valid_df.select(*_MOVIE_SCHEMA.names, *schemas.LINEAGE.names),
            ["id"],
            [-epoch_micros(ts), *schemas.LINEAGE.names],
        )
        action = when(isnull("stored"), "inserted").when(ts > col("stored"), "updated")
        changes_df = materialize(
            latest_df.join(self.read().select("id", ts.alias("stored")), "id", "left")
            .select(*_MOVIE_SCHEMA.names, action.alias("action"))
            .filter(col("action").isNotNull())
        )
        self._table.upsert(changes_df)
        merged_df = self.read().join(changes_df.select("id", "action"), "id", "left")
        return merged_df.fillna({"action": "unchanged"})

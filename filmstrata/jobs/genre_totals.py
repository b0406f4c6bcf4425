"""Incremental daily genre aggregates for the genre trend, maintained without rescanning Silver."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_divide

from filmstrata import schemas
from filmstrata.functions.columns import partial_mean_aggs, alias_columns
from filmstrata.functions.gates import has_ingestion_timestamp
from filmstrata.functions.genres import format_genre_names
from filmstrata.functions.times import format_month
from filmstrata.operators.joins import Lookup, filter_new_keys
from filmstrata.plans import cleaning
from filmstrata.plans.gold import explode_snapshot_genres
from filmstrata.plans.snapshots import filter_trusted_snapshots
from filmstrata.rules import STANDARD_GENRES
from filmstrata.schemas import BIGINT, DATE, DOUBLE, STRING
from filmstrata.sources.table import Table
from filmstrata.workspace import materialize

_KEY_SCHEMA = schemas.struct(genre=STRING, ingestion_date=DATE)
_SUMS_SCHEMA = schemas.struct(
    old_rows=BIGINT, new_rows=BIGINT, popularity_sum=DOUBLE, popularity_count=BIGINT
)
_REQUIRED_COLUMNS = (
    "id",
    "title",
    "genre_ids",
    "popularity",
    "vote_count",
    "ingestion_timestamp",
)


class GenreTotals:
    """Row counts and popularity sums by genre and day, stored at `path`, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark,
            path,
            schemas.struct(_KEY_SCHEMA, _SUMS_SCHEMA),
            partition_by=["month"],
            log_schema=schemas.select_fields(schemas.LINEAGE, "source_file"),
        )

    def read(self) -> DataFrame:
        """Return Silver and merged-file row counts and mean popularity per genre and day."""
        mean = try_divide("popularity_sum", "popularity_count").alias("mean_popularity")
        return self._table.read().select(
            *_KEY_SCHEMA.names, "old_rows", "new_rows", mean
        )

    def start_from(self, silver_df: DataFrame) -> None:
        """Initialize a new table from trusted Silver rows. No-op if it is already in use."""
        if self._table.is_new():
            self._table.append(
                _aggregate_totals(filter_trusted_snapshots(silver_df), are_new=False)
            )

    def merge(
        self, records: DataFrame, genre_names: Mapping[int, str] = STANDARD_GENRES
    ) -> None:
        """Merge complete Bronze files into the daily totals, however late they arrive.

        File names are logged in the same commit as the totals, so no file is counted twice.
        """
        self._table.recover()
        source_files = records.select("source_file").distinct()
        new_files = Lookup(
            filter_new_keys(self._table.read_log(), source_files, "source_file"),
            ["source_file"],
        )
        if new_files.is_empty():
            return
        projected = records.select(*schemas.LINEAGE.names, *_REQUIRED_COLUMNS)
        new_records = new_files.join(projected, "left_semi", spread_by=["line_no"])
        snapshots = (
            cleaning.with_parsed_timestamp(
                cleaning.filter_and_deduplicate_by_file(new_records)
            )
            .filter(has_ingestion_timestamp())
            .withColumn("genres", format_genre_names("genre_ids", genre_names))
        )
        new_totals = materialize(_aggregate_totals(snapshots, are_new=True))
        partitions = self._table.partitions_of(new_totals)
        existing = self._table.read().filter(self._table.is_in(partitions))
        grouped = existing.unionByName(new_totals).groupBy(*_KEY_SCHEMA.names, "month")
        sums = (F.sum(name).alias(name) for name in _SUMS_SCHEMA.names)
        self._table.replace(partitions, grouped.agg(*sums), log=new_files.table)


def _aggregate_totals(snapshots: DataFrame, are_new: bool) -> DataFrame:
    row_count = count("*")
    zero = lit(0).cast("bigint")
    counts = alias_columns(
        old_rows=zero if are_new else row_count, new_rows=row_count if are_new else zero
    )
    totals = (
        explode_snapshot_genres(snapshots)
        .groupBy(*_KEY_SCHEMA.names)
        .agg(*counts, *partial_mean_aggs("popularity"))
    )
    return totals.withColumn("month", format_month("ingestion_date"))

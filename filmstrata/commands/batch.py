"""Entry points for the batch jobs."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from filmstrata import schemas
from filmstrata.commands import inputs
from filmstrata.jobs import (
    bronze_triage,
    history_tables,
    serving,
    silver_load,
    silver_upkeep,
)
from filmstrata.jobs.current_movies import CurrentMovies
from filmstrata.jobs.end_to_end import LayerCounts, run_lake
from filmstrata.jobs.genre_totals import GenreTotals
from filmstrata.jobs.gold_refresh import refresh_gold
from filmstrata.jobs.ingest import ingest_pages
from filmstrata.plans.audits import compute_daily_counts
from filmstrata.rules import LISTING_PREFIX, WINDOW_DAYS
from filmstrata.sources.bronze_files import BronzeFolder
from filmstrata.sources.catalog import SILVER_TABLE, Catalog
from filmstrata.sources.gold_tables import GOLD_SCHEMAS, GoldTables
from filmstrata.sources.lake import Lake
from filmstrata.sources.silver_table import SilverTable, partition_date_column


def run(
    spark: SparkSession,
    pages: str,
    lake: str,
    as_of: datetime | None = None,
    genre_map: str | None = None,
    database: str | None = None,
    prefix: str = LISTING_PREFIX,
) -> LayerCounts:
    """Run the full pipeline from fetched pages through Bronze and Silver to published Gold."""
    responses_df = spark.read.schema(schemas.API_PAGES).parquet(pages)
    data_lake = Lake(spark, lake, database, prefix)
    return run_lake(
        responses_df, data_lake, as_of, inputs.load_genre_names(spark, genre_map)
    )


def ingest(spark: SparkSession, pages: str, bronze: str) -> DataFrame:
    """Write each complete run to Bronze as one NDJSON file and return a report of all runs."""
    responses_df = spark.read.schema(schemas.API_PAGES).parquet(pages)
    return ingest_pages(responses_df, BronzeFolder(spark, bronze))


def load(
    spark: SparkSession,
    bronze: str,
    silver: str,
    genre_map: str | None = None,
    prefix: str = LISTING_PREFIX,
) -> DataFrame:
    """Incrementally load new Bronze files into Silver and return a per-file report."""
    bronze_folder = BronzeFolder(spark, bronze, prefix=prefix)
    table = SilverTable(spark, silver)
    return silver_load.load_files(
        bronze_folder, table, inputs.load_genre_names(spark, genre_map)
    ).report


def refresh(
    spark: SparkSession,
    silver: str,
    gold: str,
    as_of: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild and publish the four Gold tables and return their row counts."""
    tables = GoldTables(spark, gold, Catalog(spark, database))
    refresh_gold(SilverTable(spark, silver), tables, as_of)
    return tables.row_counts()


def export_feeds(spark: SparkSession, gold: str, target: str) -> None:
    """Export the Gold tables in the dashboard's display order."""
    serving.export_feeds(inputs.require_gold_tables(spark, gold), target)


def measures(spark: SparkSession, gold: str) -> DataFrame:
    """Compute the five dashboard KPIs from the Gold tables."""
    return serving.compute_dashboard_kpis(inputs.require_gold_tables(spark, gold))


def sql(
    spark: SparkSession, lake: str, statement: str, database: str | None = None
) -> DataFrame:
    """Register the lake's Silver and Gold tables and run a Spark SQL statement."""
    return Lake(spark, lake, database).register().sql(statement)


def quarantine(spark: SparkSession, bronze: str, target: str) -> DataFrame:
    """Copy unparseable Bronze files to quarantine and return their malformed lines."""
    return bronze_triage.quarantine_files(BronzeFolder(spark, bronze).lines(), target)


def append(
    spark: SparkSession,
    bronze: str,
    silver: str,
    rejects: str,
    genre_map: str | None = None,
) -> DataFrame:
    """Append only snapshots not already in Silver, so redelivered files add no duplicates."""
    return silver_load.append_new_snapshots(
        inputs.records(spark, bronze, rejects),
        SilverTable(spark, silver),
        f"{rejects}/unstamped_records",
        inputs.load_genre_names(spark, genre_map),
    )


def reprocess(
    spark: SparkSession,
    bronze: str,
    silver: str,
    rejects: str,
    genre_map: str | None = None,
) -> None:
    """Overwrite the Silver rows for the runs found in a Bronze folder."""
    records_df = inputs.records(spark, bronze, rejects)
    table = inputs.require_silver_table(spark, silver)
    silver_upkeep.reprocess_runs(
        records_df, table, inputs.load_genre_names(spark, genre_map)
    )


def compact(spark: SparkSession, silver: str, since: date | None = None) -> None:
    """Compact Silver's daily partitions and remove duplicate rows caused by replays."""
    silver_upkeep.compact(inputs.require_silver_table(spark, silver), since)


def adopt(
    spark: SparkSession, source: str, silver: str, database: str | None = None
) -> None:
    """Import new Parquet files from another tool into Silver, even if their schemas differ."""
    silver_upkeep.import_mixed_schema_files(
        source, SilverTable(spark, silver), Catalog(spark, database)
    )


def sync_catalog(
    spark: SparkSession, silver: str, database: str | None = None
) -> DataFrame:
    """Register Silver and its partitions in the catalog and return per-partition counts."""
    silver_df = Catalog(spark, database).sync_silver(SilverTable(spark, silver))
    return compute_daily_counts(silver_df, partition_date_column())


def describe(
    spark: SparkSession, lake: str | None = None, database: str | None = None
) -> DataFrame:
    """List the Silver and Gold columns in the catalog, registering the lake first if given."""
    catalog = (
        Lake(spark, lake, database).register() if lake else Catalog(spark, database)
    )
    return catalog.describe([SILVER_TABLE, *GOLD_SCHEMAS])


def backfill(
    spark: SparkSession, silver: str, since: date, until: date, target: str
) -> DataFrame:
    """Backfill genre performance as of each scheduled refresh in a date range."""
    history_df = inputs.require_silver_table(spark, silver).read_since(
        since - timedelta(days=WINDOW_DAYS)
    )
    refresh_times = history_tables.scheduled_refreshes(since, until)
    return history_tables.backfill_genre_performance(history_df, refresh_times, target)


def rebuild_periods(spark: SparkSession, silver: str, target: str) -> DataFrame:
    """Rebuild the validity periods (SCD Type 2) of each movie's title and genres."""
    history_df = inputs.require_silver_table(spark, silver).read()
    return history_tables.rebuild_attribute_history(history_df, target)


def merge_movies(
    spark: SparkSession, bronze: str, silver: str, target: str, rejects: str
) -> DataFrame:
    """Upsert a Bronze folder into the table of latest movie records, seeded from Silver."""
    table = CurrentMovies(spark, target)
    table.start_from(inputs.require_silver_table(spark, silver).read())
    return table.merge(inputs.records(spark, bronze, rejects))


def merge_totals(
    spark: SparkSession,
    bronze: str,
    silver: str,
    target: str,
    rejects: str,
    genre_map: str | None = None,
) -> DataFrame:
    """Merge a folder of new Bronze files into the daily genre totals, seeded from Silver."""
    totals = GenreTotals(spark, target)
    totals.start_from(inputs.require_silver_table(spark, silver).read())
    totals.merge(
        inputs.records(spark, bronze, rejects),
        inputs.load_genre_names(spark, genre_map),
    )
    return totals.read()

"""Queries that publish the Gold tables and serve the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from filmstrata.jobs.end_to_end import run_lake
from filmstrata.jobs.serving import export_feeds, compute_dashboard_kpis
from filmstrata.plans import dashboard, gold
from filmstrata.queries import inputs
from filmstrata.queries.inputs import AS_OF
from filmstrata.schemas import SILVER
from filmstrata.sources.catalog import SILVER_TABLE
from filmstrata.sources.dataset import read_table
from filmstrata.sources.gold_tables import (
    GENRE_PERFORMANCE,
    GENRE_TREND,
    GOLD_SCHEMAS,
    MOVIE_RANKING,
    OVEREXPOSED_MOVIES,
)
from filmstrata.sources.lake import Lake
from filmstrata.workspace import materialize


def gold_genre_performance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish each genre's popularity, rating, votes and combined score."""
    movies = inputs.read_current_movies(spark, data_dir, as_of)
    return _publish_and_read(GENRE_PERFORMANCE, gold.build_genre_performance(movies))


def gold_movie_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish every current movie with its recommendation score."""
    movies = inputs.read_current_movies(spark, data_dir, as_of)
    return _publish_and_read(MOVIE_RANKING, gold.build_movie_ranking(movies))


def gold_overexposed_movies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish movies with above-average popularity and below-average ratings."""
    columns = GOLD_SCHEMAS[OVEREXPOSED_MOVIES].names
    movies = materialize(
        inputs.read_current_movies(spark, data_dir, as_of).select(*columns)
    )
    return _publish_and_read(OVEREXPOSED_MOVIES, gold.overexposed_movies(movies))


def gold_genre_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish each genre's popularity change between the first and last days of the window."""
    return _publish_and_read(
        GENRE_TREND,
        gold.build_genre_trend(inputs.read_recent_snapshots(spark, data_dir, as_of)),
    )


def gold_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish all four Gold tables for `as_of` and return their row counts."""
    return inputs.create_lake_with_gold(spark, data_dir, as_of).gold.row_counts()


def lake_end_to_end(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Process API pages through Bronze, Silver and Gold in an empty lake and return the ranking."""
    lake = Lake.scratch(spark)
    pages = read_table(spark, data_dir, "api_pages")
    genre_names = inputs.genre_names(spark, data_dir)
    run_lake(pages, lake, as_of, genre_names)
    return lake.gold.read(MOVIE_RANKING).drop("release_date")


def catalog_describe(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish Gold, register Silver and return their column metadata from the catalog."""
    catalog = inputs.create_lake_with_gold(spark, data_dir, as_of).catalog
    catalog.register(
        SILVER_TABLE, inputs.get_silver_table(spark, data_dir).path, SILVER
    )
    return catalog.describe([SILVER_TABLE, *GOLD_SCHEMAS])


def dashboard_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the five dashboard KPIs from the published Gold tables."""
    return compute_dashboard_kpis(
        inputs.create_lake_with_gold(spark, data_dir, as_of).gold
    )


def dashboard_ordered_feeds(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the Gold tables in dashboard sort order and return each row's position."""
    lake = inputs.create_lake_with_gold(spark, data_dir, as_of)
    return dashboard.rank_feed_rows(export_feeds(lake.gold, lake.table_path("feeds")))


def dashboard_slicer_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate dashboard metrics for every combination of the three slicers."""
    return dashboard.compute_slicer_totals(
        inputs.read_current_movies(spark, data_dir, as_of)
    )


def top_ten_recommended(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top ten movies by recommendation score."""
    return dashboard.get_top_movies(
        gold.build_movie_ranking(inputs.read_current_movies(spark, data_dir, as_of))
    )


def movie_genre_bridge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a bridge table with one row per movie and genre, for dashboard genre filters."""
    return dashboard.build_genre_bridge(
        inputs.read_current_movies(spark, data_dir, as_of)
    )


def _publish_and_read(name: str, rows: DataFrame) -> DataFrame:
    gold_tables = Lake.scratch(rows.sparkSession).gold
    gold_tables.publish({name: rows})
    return gold_tables.read(name)

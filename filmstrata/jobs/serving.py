"""Serve the published Gold tables to the dashboard without modifying them."""

from functools import partial

from pyspark.sql import DataFrame

from filmstrata.plans import dashboard
from filmstrata.plans.dashboard import FEEDS, Feed
from filmstrata.sources.gold_tables import (
    GENRE_PERFORMANCE,
    MOVIE_RANKING,
    OVEREXPOSED_MOVIES,
    GoldTables,
)
from filmstrata.sources.parquet import overwrite_table
from filmstrata.workspace import run_concurrently


def compute_dashboard_kpis(gold: GoldTables) -> DataFrame:
    """Return a single row with the dashboard's five headline KPIs."""
    tables = map(gold.read, (MOVIE_RANKING, GENRE_PERFORMANCE, OVEREXPOSED_MOVIES))
    return dashboard.compute_kpis(*tables)


def export_feeds(gold: GoldTables, output_dir: str) -> dict[str, DataFrame]:
    """Export each full Gold table, sorted for the dashboard, to a subdirectory of `output_dir`.

    Reading a feed's files in file name order preserves the sort order. Returns the feeds by name.
    """

    def export_feed(name: str, feed: Feed) -> DataFrame:
        return overwrite_table(
            dashboard.sort_feed(gold.read(feed.table), feed), f"{output_dir}/{name}"
        )

    export_tasks = [partial(export_feed, name, feed) for name, feed in FEEDS.items()]
    return dict(zip(FEEDS, run_concurrently(gold.spark, export_tasks)))

"""Per-movie history: trends, spikes, attribute changes and deltas for incoming records."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, max_by, min_by, try_divide

from filmstrata import schemas
from filmstrata.functions.columns import alias_columns
from filmstrata.functions.gates import has_ingestion_timestamp
from filmstrata.functions.times import to_utc_date, epoch_micros, to_micros
from filmstrata.operators import timeline
from filmstrata.plans.cleaning import with_parsed_timestamp
from filmstrata.plans.gold import MIN_TREND_DAYS
from filmstrata.plans.snapshots import deduplicate_snapshots

SPIKE_FACTOR = 3
SPIKE_LOOKBACK = timedelta(days=7)
SPIKE_MIN_SNAPSHOTS = 3

_TIMESTAMP_COLUMN = "ingestion_timestamp"


def compute_movie_trends(snapshots: DataFrame) -> DataFrame:
    """Compute each movie's change in popularity and votes between its first and last snapshot."""
    first = min_by("popularity", _TIMESTAMP_COLUMN)
    last = max_by("popularity", _TIMESTAMP_COLUMN)
    votes_gained = max_by("vote_count", _TIMESTAMP_COLUMN) - min_by(
        "vote_count", _TIMESTAMP_COLUMN
    )
    elapsed = epoch_micros(F.max(_TIMESTAMP_COLUMN)) - epoch_micros(
        F.min(_TIMESTAMP_COLUMN)
    )
    trends = snapshots.groupBy("id").agg(
        *alias_columns(
            days_observed=count_distinct(to_utc_date()),
            first_popularity=first,
            last_popularity=last,
            popularity_change=last - first,
            peak_popularity=F.max("popularity"),
            votes_gained=votes_gained,
            votes_per_day=try_divide(
                votes_gained, elapsed / to_micros(timedelta(days=1))
            ),
        )
    )
    return trends.filter(col("days_observed") >= MIN_TREND_DAYS)


def detect_popularity_spikes(
    silver: DataFrame,
    factor: float = SPIKE_FACTOR,
    lookback: timedelta = SPIKE_LOOKBACK,
    min_snapshots: int = SPIKE_MIN_SNAPSHOTS,
) -> DataFrame:
    """Return snapshots whose popularity exceeds `factor` times the movie's trailing mean."""
    snapshots = deduplicate_snapshots(
        silver.filter(col("popularity").isNotNull()), "popularity"
    )
    popularity = col("popularity")
    baseline = col("baseline")
    hot_keys = timeline.heavy_keys(silver, "id")
    return (
        timeline.with_trailing_totals(
            snapshots, "id", _TIMESTAMP_COLUMN, "popularity", lookback, heavy=hot_keys
        )
        .filter(col("trailing_count") >= min_snapshots)
        .select(
            *snapshots.columns,
            try_divide("trailing_sum", "trailing_count").alias("baseline"),
            col("trailing_count").alias("baseline_count"),
        )
        .filter((baseline > 0) & (popularity > factor * baseline))
        .withColumn("ratio", popularity / baseline)
    )


def detect_vote_drops(silver: DataFrame) -> DataFrame:
    """Return snapshots below the movie's previous non-null vote count; votes should only grow."""
    snapshots = deduplicate_snapshots(
        silver.filter(col("vote_count").isNotNull()), "vote_count"
    )
    hot_keys = timeline.heavy_keys(silver, "id")
    votes_lost = col("previous_vote_count") - col("vote_count")
    return (
        timeline.asof_join(
            snapshots,
            snapshots,
            "id",
            _TIMESTAMP_COLUMN,
            heavy=hot_keys,
            spread_by=[_TIMESTAMP_COLUMN],
        )
        .filter(votes_lost > 0)
        .select(
            *snapshots.columns,
            *alias_columns(
                previous_timestamp=f"previous_{_TIMESTAMP_COLUMN}",
                votes_lost=votes_lost,
            ),
        )
    )


def build_attribute_history(silver: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each movie's title and genres."""
    attributes = ("title", "genres")
    snapshots = deduplicate_snapshots(silver, *attributes)
    hot_keys = timeline.heavy_keys(silver, "id")
    periods = timeline.build_validity_periods(
        snapshots, "id", _TIMESTAMP_COLUMN, attributes, heavy=hot_keys
    )
    return periods.withColumnRenamed("point_count", "snapshot_count")


def compare_to_previous_snapshot(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare each incoming record with the movie's preceding Silver snapshot."""
    metrics = ("popularity", "vote_count")
    lineage = schemas.LINEAGE.names
    incoming = (
        with_parsed_timestamp(records)
        .filter(col("id").isNotNull() & has_ingestion_timestamp())
        .select(*lineage, "id", _TIMESTAMP_COLUMN, *metrics)
    )
    history = silver.select("id", _TIMESTAMP_COLUMN, *metrics)
    hot_keys = timeline.heavy_keys(
        records.select("id").union(silver.select("id")), "id"
    )
    joined = timeline.asof_join(
        incoming, history, "id", _TIMESTAMP_COLUMN, heavy=hot_keys, spread_by=lineage
    )
    return joined.select(
        *lineage,
        "id",
        _TIMESTAMP_COLUMN,
        *alias_columns(
            previous_timestamp=f"previous_{_TIMESTAMP_COLUMN}",
            previous_popularity="previous_popularity",
            popularity_change=col("popularity") - col("previous_popularity"),
            new_votes=col("vote_count") - col("previous_vote_count"),
        ),
    )

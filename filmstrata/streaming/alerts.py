"""Streaming alerts that flag overexposed movies without waiting for the next Gold refresh."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from filmstrata import schemas
from filmstrata.functions.gates import passes_quality_gate
from filmstrata.functions.scores import is_overexposed
from filmstrata.operators.joins import Lookup
from filmstrata.plans.gold import compute_catalog_means
from filmstrata.schemas import BOOLEAN, DOUBLE
from filmstrata.sources.parquet import rebalance_for_write
from filmstrata.sources.table import Table
from filmstrata.streaming.runner import StreamRunner

_MOVIE_SCHEMA = schemas.select_fields(
    schemas.SILVER, "id", "popularity", "vote_average"
)
_ALERT_SCHEMA = schemas.struct(
    schemas.LINEAGE,
    _MOVIE_SCHEMA,
    mean_popularity=DOUBLE,
    mean_rating=DOUBLE,
    in_ranking=BOOLEAN,
)


def alert_on_overexposure(
    records_df: DataFrame, movies_df: DataFrame, output_dir: str, runner: StreamRunner
) -> DataFrame:
    """Write an alert per overexposed record that passes the quality gate, and return all alerts.

    Records are compared with the means of `movies_df`. These movies are saved in `output_dir` on
    the first run, so a restart uses the same baseline even if Silver has changed.
    """
    spark = records_df.sparkSession
    baseline_table = Table(spark, f"{output_dir}/yardstick", _MOVIE_SCHEMA)
    if baseline_table.is_new():
        baseline_table.append(movies_df)
    means = compute_catalog_means(baseline_table.read()).first().asDict()
    ranking_lookup = Lookup(
        baseline_table.read().select("id", lit(True).alias("in_ranking")), ["id"]
    )
    alerts_table = Table(
        spark, f"{output_dir}/alerts", _ALERT_SCHEMA, partition_by=["batch"]
    )
    overexposed_df = (
        records_df.withColumns(
            {name: lit(mean).cast("double") for name, mean in means.items()}
        )
        .filter(passes_quality_gate() & is_overexposed())
        .select(*schemas.LINEAGE.names, *_MOVIE_SCHEMA.names, *means)
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = ranking_lookup.join(
            batch_df, "left", spread_by=schemas.LINEAGE.names
        ).fillna(False)
        alerts_df = rebalance_for_write(flagged_df).withColumn(
            "batch", lit(str(batch_id))
        )
        alerts_table.replace([f"batch={batch_id}"], alerts_df)

    runner.run(overexposed_df, write_alerts)
    return alerts_table.read().drop("batch")

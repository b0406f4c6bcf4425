"""Range partitioning for data that is too large to sort in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from filmstrata.workspace import materialize


def with_range_bucket(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add `_range`, a bucket ID that increases with `sort_cols`, with roughly equal bucket sizes.

    Boundaries adapt to the data distribution, but tied rows stay in the same bucket. Spark
    resamples the boundaries on every execution, so the result is checkpointed before further use.
    """
    return materialize(
        df.repartitionByRange(*sort_cols).withColumn("_range", spark_partition_id())
    )

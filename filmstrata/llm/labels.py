"""Sample a bounded set of labels for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64


def sample_labels(labels: DataFrame, label_col: str, max_labelled: int) -> DataFrame:
    """Return `doc_id` and `label` for at most `max_labelled` documents, small enough to broadcast.

    Only rows with a non-null id and a `label_col` value of 0 or 1 are used. Documents with
    conflicting labels are excluded. Sampling is by hash of the id, so it is deterministic.
    """
    label_value = col(label_col).cast("int")
    sampled_df = (
        labels.filter(col("doc_id").isNotNull() & label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_value).alias("label"), F.max(label_value).alias("highest"))
        .filter(col("label") == col("highest"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    return broadcast(sampled_df.select("doc_id", "label"))

"""Handle data skew from rows duplicated, ID included, often enough to overload a task.

Duplicates with different IDs can be partitioned by ID. Exact duplicates have no column to
distribute them by, so operators detect these skewed keys up front. Detection affects only the
execution plan and never changes a score or result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, substring_index, xxhash64

from filmstrata.llm.documents import row_key, get_shuffle_partitions
from filmstrata.workspace import materialize_to_parquet

# Lower bound on the skew threshold for small tables: any task can handle this many rows.
_MIN_SKEW_ROWS = 1000


def find_skewed_hashes(df: DataFrame, hash_col: Column) -> list[int]:
    """Return the values of `hash_col` whose row count exceeds half an average shuffle partition.

    The number of such values is always less than twice the number of partitions.
    """
    threshold = max(df.count() / (2 * get_shuffle_partitions(df)), _MIN_SKEW_ROWS)
    counts = df.select(hash_col.alias("hash")).groupBy("hash").count()
    return [value for value, _ in counts.filter(col("count") > threshold).collect()]


def find_skewed_keys(docs: DataFrame) -> list[int]:
    """Return skewed `row_key` hashes. Text is read only if some `doc_id` (or null) is skewed."""
    if not find_skewed_hashes(docs, xxhash64("doc_id")):
        return []
    return find_skewed_hashes(docs, xxhash64(row_key()))


def skew_aware_join(
    docs: DataFrame, results: DataFrame, join_key: Column, how: str
) -> DataFrame:
    """Join `docs` to `results` on `row_key() == join_key`. `results` must be unique on that key.

    Rows with skewed keys are not shuffled; their few matching results are broadcast instead.
    """
    join_condition = row_key() == join_key
    skewed_hashes = find_skewed_keys(docs)
    if not skewed_hashes:
        return docs.join(results, join_condition, how)
    materialized = materialize_to_parquet(results)
    is_skewed = xxhash64(row_key()).isin(skewed_hashes)
    skewed_results = broadcast(
        materialized.filter(xxhash64(join_key).isin(skewed_hashes))
    )
    non_skewed = docs.filter(~is_skewed).join(materialized, join_condition, how)
    return non_skewed.union(
        docs.filter(is_skewed).join(skewed_results, join_condition, how)
    )


def row_position_hash() -> Column:
    """Hash a row's position in a Parquet table to distinguish duplicates. Stable on task retry."""
    # Use only the part number, since the rest of the file name is regenerated on every run.
    part_number = substring_index("_metadata.file_name", "-", 2)
    return xxhash64(part_number, "_metadata.row_index")

"""Near-duplicate document detection with SimHash (Charikar, 2002).

Text is lowercased (ASCII only) and split on ASCII whitespace. Every shingle, including repeats, is
hashed with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes.
Documents within a small Hamming distance share an edge, and each connected component is a group.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, row_number
from xxhash import xxh64_intdigest

from filmstrata.llm.byte_index import MAX_POSTING_LIST_SIZE, find_spanning_edges
from filmstrata.llm.documents import empty_if_null, row_key, temp_column_name
from filmstrata.llm.floods import row_position_hash
from filmstrata.llm.scratch import store
from filmstrata.operators.components import connected_components
from filmstrata.operators.joins import Lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text.

    Text shorter than a shingle counts as one shingle. Null, empty or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fingerprint(value.as_py(), shingle_words) for value in texts),
            pa.int64(),
        )

    return compute_fingerprints(empty_if_null(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicates.

    `component_id` is the smallest id in the row's connected component, which may be its own. It is
    null only if every id in the component is null. Other columns are dropped.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        store(fingerprints).withColumn("place", row_position_hash()), max_distance
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_posting_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Compute `near_duplicate_groups` from a materialized table of `doc_id` and `fingerprint`.

    Extra columns are used only as a salt to spread rows with the same fingerprint across tasks.
    """
    members = _assign_components(
        fingerprints, "doc_id", max_distance, max_posting_list_size
    )
    component_stats = members.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("copies").alias("size")
    )
    duplicate_groups = Lookup(
        component_stats.filter(col("size") > 1).drop("size"), ["root"]
    )
    assignments = duplicate_groups.join(members, spread_by=["fingerprint"]).select(
        "fingerprint", "component_id"
    )
    joined = Lookup(assignments, ["fingerprint"]).join(
        fingerprints, "left", spread_by=fingerprints.columns
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return joined.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort first. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = temp_column_name(docs)
    fingerprint = simhash("text", shingle_words)
    fingerprints = docs.select(row_key().alias("key"), fingerprint.alias("fingerprint"))
    members = _assign_components(
        store(fingerprints), "key", max_distance, MAX_POSTING_LIST_SIZE
    )
    keys_to_keep = (
        members.groupBy("root").agg(F.min("first").alias(key_col)).drop("root")
    )
    row_number_col = f"{key_col}copy"
    deduplicated = (
        docs.withColumn(key_col, row_key())
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy("doc_id")),
        )
        .filter(col(row_number_col) == 1)
    )
    return deduplicated.join(keys_to_keep, key_col, "left_semi").drop(
        key_col, row_number_col
    )


def _assign_components(
    fingerprints: DataFrame, id_col: str, max_distance: int, max_posting_list_size: int
) -> DataFrame:
    """Return the minimum id (`first`), row count (`copies`) and component `root` per fingerprint.

    Fingerprints are deduplicated before the search, so even a hot key needs only one index entry.
    """
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min(id_col).alias("first"), count("*").alias("copies")
        )
    )
    edges = find_spanning_edges(
        distinct_fingerprints, max_distance, max_posting_list_size
    )
    roots = connected_components(edges, "left", "right").withColumnRenamed(
        "node", "fingerprint"
    )
    return distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )

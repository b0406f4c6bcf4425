"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and paths shrink geometrically, so long chains need few extra iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from filmstrata.operators.joins import Lookup
from filmstrata.workspace import materialize_to_parquet

_EDGE_BYTES = 16


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component."""
    pairs = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize_to_parquet(pairs.distinct())
    while True:
        edge_count, unconverged_count = _get_convergence_stats(edges)
        if not unconverged_count:
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        size_bytes = edge_count * _EDGE_BYTES
        edges = materialize_to_parquet(
            _small_star(_large_star(edges, size_bytes), size_bytes)
        )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = Lookup(min_neighbours, ["low"], size_bytes).join(
        edges, "left", spread_by=["high"]
    )
    return joined_df.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _get_min_neighbours(edges)
    joined_df = Lookup(min_neighbours, ["high"], size_bytes).join(
        edges, spread_by=["low"]
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _get_convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Count the edges, and the nodes that are not yet the centre or a leaf of a single star."""
    nodes = (
        edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.sum("is_high").alias("as_high"), count("*").alias("degree"))
    )
    is_unconverged = (col("as_high") > 0) & (col("degree") > 1)
    edge_count, unconverged_count = nodes.agg(
        F.sum("as_high"), count_if(is_unconverged)
    ).first()
    return edge_count or 0, unconverged_count

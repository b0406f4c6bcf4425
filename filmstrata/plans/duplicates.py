"""Entity resolution for movies that appear under more than one id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    sha2,
    trim,
    when,
)

from filmstrata.functions.columns import alias_columns
from filmstrata.functions.gates import has_text
from filmstrata.operators.components import connected_components
from filmstrata.operators.joins import Lookup
from filmstrata.operators.keyed import first_per_key
from filmstrata.workspace import materialize


def cluster_duplicate_movies(movies: DataFrame) -> DataFrame:
    """Assign each movie a `cluster_id` (the lowest id in its cluster) and a `cluster_size`.

    Two movies are duplicates if they share a release date and title, share an overview, or match
    transitively. Each movie is linked only to the lowest id with the same fingerprint, so the edge
    count stays linear even when many movies share a boilerplate overview.
    """
    fingerprinted = materialize(
        movies.select("id", _fingerprints().alias("fingerprints"))
    )
    fingerprints = fingerprinted.select(
        "id", explode("fingerprints").alias("fingerprint")
    )
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .agg(*alias_columns(first_id=F.min("id"), movies=count("*")))
        .filter(col("movies") > 1)
        .drop("movies")
    )
    edges = Lookup(shared_fingerprints, ["fingerprint"]).join(
        fingerprints, spread_by=["id"]
    )
    duplicates = connected_components(edges, "id", "first_id").toDF("id", "cluster_id")
    cluster_sizes = duplicates.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = (
        fingerprinted.select("id")
        .join(duplicates, "id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "id"))
    )
    members_with_size = Lookup(cluster_sizes, ["cluster_id"]).join(
        members, "left", spread_by=["id"]
    )
    return members_with_size.select("id", "cluster_id", "cluster_size").fillna(
        {"cluster_size": 1}
    )


def deduplicate_ranking(ranking: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep each cluster's highest-scoring movie (lowest id on ties) and count its `ranked_ids`."""
    score = col("score_recomendacion")
    candidates = clusters.join(ranking, "id").select("cluster_id", "id", "title", score)
    sort_order = [score.isNull(), -score, "id"]
    return first_per_key(candidates, ["cluster_id"], sort_order, ranked_ids=count("*"))


def _fingerprints() -> Column:
    """Hash a movie's match keys with SHA-256 to avoid reshuffling long overviews."""
    release_date = col("release_date").cast("string")
    title_key = concat(lit("title|"), release_date, lit("|"), lower(trim("title")))
    overview_key = concat(lit("overview|"), "overview")
    return array_compact(
        array(
            when(has_text("title"), sha2(title_key, 256)),
            when(has_text("overview"), sha2(overview_key, 256)),
        )
    )

"""Approximate nearest-neighbour search over movie overviews, avoiding an all-pairs comparison.

Latent semantic analysis embeds each overview in a low-dimensional topic space, and `similarity` is
the cosine similarity of two embeddings. Overviews with the same word set are deduplicated first.

Candidates come from random-hyperplane locality-sensitive hashing (LSH). Each hash table is sorted
by signature and split into equal-sized buckets, so dense regions are split on more bits and every
overview is assigned to a bucket.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    transform,
    xxhash64,
)

from filmstrata.functions.columns import alias_columns
from filmstrata.functions.gates import has_text
from filmstrata.functions.text import distinct_words
from filmstrata.models import topic_space
from filmstrata.operators.joins import Lookup
from filmstrata.operators.keyed import top_n_per_key
from filmstrata.workspace import materialize

BUCKET_SIZE = 1024

# Feature hashing fixes the size of the model sent to each task at 4 MB.
_NUM_FEATURES = 1 << 15
_NUM_TOPICS = 24
_NUM_OVERSAMPLES = 8
_POWER_ITERATIONS = 3
_NUM_HASH_TABLES = 8
_NUM_HYPERPLANES = 64


def find_similar_titles(movies: DataFrame, count: int = 5, seed: int = 0) -> DataFrame:
    """Return the `count` most similar other movies for each movie that has an overview."""
    features_df = vectorize_overviews(movies)
    return find_similar_movies(features_df, embed_overviews(features_df, seed), count)


def vectorize_overviews(movies: DataFrame) -> DataFrame:
    """Return `id`, the hashed words as `features`, and a hash of the word set as `overview`."""
    hashed_words = transform("words", lambda word: pmod(F.hash(word), _NUM_FEATURES))
    return materialize(
        movies.filter(has_text("overview"))
        .withColumn("words", sort_array(distinct_words("overview")))
        .select("id", *alias_columns(overview=xxhash64("words"), features=hashed_words))
    )


def embed_overviews(features_df: DataFrame, seed: int = 0) -> DataFrame:
    """Compute the topic `vector` and LSH `signatures` of each distinct `overview`."""
    documents = materialize(
        features_df.select("overview", "features").dropDuplicates(["overview"])
    )
    rng = np.random.default_rng(seed)
    idf = _compute_idf(documents)
    topics = _compute_topic_vectors(documents, idf, rng)
    planes = rng.standard_normal((_NUM_HASH_TABLES, _NUM_TOPICS, _NUM_HYPERPLANES))
    embed_batches = partial(
        topic_space.locate, rarity=idf, topics=topics, planes=planes
    )
    schema = "overview bigint, vector array<double>, signatures array<bigint>"
    return materialize(documents.mapInArrow(embed_batches, schema))


def find_similar_movies(
    features_df: DataFrame,
    embeddings: DataFrame,
    count: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each movie's top `count` matches. Identical word sets rank first, at similarity 1.

    Among movies that share an overview, only the lowest `count + 1` IDs are candidate matches.
    """
    movie_ids = features_df.select("overview", "id")
    match_order = [desc("similarity"), "similar_id"]
    candidate_ids = top_n_per_key(movie_ids, "overview", ["id"], count + 1).drop(
        "position"
    )
    self_pairs = embeddings.select(
        "overview", *alias_columns(other="overview", similarity=lit(1.0))
    )
    pairs = _find_nearest_overviews(embeddings, count, bucket_size).unionByName(
        self_pairs
    )
    candidates = pairs.join(candidate_ids.toDF("other", "similar_id"), "other").drop(
        "other"
    )
    overview_matches = top_n_per_key(candidates, "overview", match_order, count + 1)
    movie_matches = Lookup(overview_matches.drop("position"), ["overview"]).join(
        movie_ids, spread_by=["id"]
    )
    top_matches = top_n_per_key(
        movie_matches.filter(col("id") != col("similar_id")), "id", match_order, count
    )
    return top_matches.select("id", "position", "similar_id", "similarity")


def _find_nearest_overviews(
    embeddings: DataFrame, count: int, bucket_size: int
) -> DataFrame:
    hash_entries = embeddings.select(
        "*", posexplode("signatures").alias("table", "signature")
    )
    # Limit the partition count so that each partition holds enough candidate neighbours.
    max_partitions = int(
        embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(
        max_partitions, 1 + _NUM_HASH_TABLES * embeddings.count() // (8 * bucket_size)
    )
    sort_cols = ("table", "signature", "overview")
    neighbours = (
        hash_entries.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("overview", "vector")
        .mapInArrow(
            partial(
                topic_space.closest_in_buckets, count=count, bucket_size=bucket_size
            ),
            "overview bigint, other bigint, similarity double",
        )
    )
    return neighbours.groupBy("overview", "other").agg(
        F.max("similarity").alias("similarity")
    )


def _compute_idf(documents: DataFrame) -> np.ndarray:
    """Compute each feature's inverse document frequency, or 0 if it occurs at most once."""
    counts = (
        documents.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    num_docs = documents.agg(F.count("*")).scalar()
    doc_freq = col("count")
    idf_df = counts.filter(doc_freq > 1).select(
        "feature", log((num_docs + 1) / doc_freq)
    )
    features, values = (column.to_numpy() for column in idf_df.toArrow().columns)
    idf = np.zeros(_NUM_FEATURES)
    idf[features] = values
    return idf


def _compute_topic_vectors(
    documents: DataFrame, rarity: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Compute the leading singular vectors by block power iteration, with one scan per iteration.

    The first vector is dropped because it only captures what all overviews have in common.
    """
    topics = rng.standard_normal(
        (_NUM_TOPICS + _NUM_OVERSAMPLES, _NUM_FEATURES), dtype=np.float32
    )
    topic_cols = [f"topic_{i}" for i in range(len(topics))]
    schema = ", ".join(["feature bigint", *(f"{name} double" for name in topic_cols)])
    for _ in range(_POWER_ITERATIONS):
        power_step = partial(topic_space.amplify, rarity=rarity, topics=topics)
        totals = (
            documents.mapInArrow(power_step, schema)
            .groupBy("feature")
            .sum(*topic_cols)
            .toArrow()
        )
        features, *weights = (
            column.to_numpy() for column in totals.sort_by("feature").columns
        )
        basis = np.linalg.svd(np.array(weights), full_matrices=False).Vh
        topics = np.zeros_like(topics)
        topics[: len(basis), features] = basis
    return topics[1 : _NUM_TOPICS + 1]

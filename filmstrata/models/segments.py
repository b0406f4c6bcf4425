"""K-means segmentation of movies by popularity, rating and vote count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, log, log1p, stddev_pop

from filmstrata.functions.columns import alias_columns
from filmstrata.workspace import materialize

NUM_SEGMENTS = 6

_MAX_ITERATIONS = 100

# K-means converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.02


def segment_movies(
    movies: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return three z-scores and a k-means `segment` per rated movie with non-negative popularity.

    Popularity and vote count are log-scaled so that a few outliers do not dominate the clusters.
    """
    features = {
        "z_popularity": log1p("popularity"),
        "z_rating": col("vote_average"),
        "z_votes": log("vote_count"),
    }
    valid_df = movies.filter(col("vote_average").isNotNull() & (col("popularity") >= 0))
    features_df = materialize(valid_df.select("id", *alias_columns(**features)))
    stats = features_df.agg(
        *(array(avg(name), stddev_pop(name)) for name in features)
    ).first()
    for name, (mean, stddev) in zip(features, stats):
        features_df = features_df.withColumn(
            name, (col(name) - mean) / stddev if stddev else lit(0.0)
        )
    if not any(stddev for _, stddev in stats):
        return features_df.withColumn("segment", lit(0))

    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        features_df
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        predictionCol="segment",
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")

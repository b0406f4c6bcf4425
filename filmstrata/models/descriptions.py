"""Predictive models based on a movie's pre-release metadata and overview.

Each model returns the movie's data split as `role`. Models are fit on `train` movies only, so the
held-out `test` movies (every fifth id) measure performance on unseen titles.
"""

from collections.abc import Callable
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    log,
    log1p,
    max_by,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from filmstrata.functions.columns import clamp, alias_columns
from filmstrata.functions.gates import (
    has_enough_votes,
    has_text,
    has_popularity_and_rating,
)
from filmstrata.functions.genres import known_genres
from filmstrata.functions.scores import is_overexposed
from filmstrata.functions.text import distinct_words
from filmstrata.operators.joins import Lookup
from filmstrata.plans.gold import with_catalog_means
from filmstrata.workspace import materialize, run_concurrently

_TEST_MODULUS = 5
_MAX_RATING = 10.0

# L2 regularization: each weight shrinks as if this many extra movies had shown zero effect.
_PRIOR_MOVIES = 25
_ITERATIONS = 40

# Metadata and words are hashed into separate vectors, so no term is dropped and the two feature
# groups cannot collide.
_FACT_BUCKETS = 1 << 14
_WORD_BUCKETS = 1 << 15
_WORD_SMOOTHING = 0.05

# Candidate L2 norms for the overview vector. A smaller norm regularizes word features more.
_WORD_SCALES = (0.5, 3.0)
_VALIDATION_MODULUS = 4


def suggest_genres(movies: DataFrame) -> DataFrame:
    """Predict the most likely genre of each movie with an overview, using naive Bayes on its words.

    The model is a (word, genre) table, so it supports any number of genres. Candidates are the
    genres that share a word with the movie, with the most frequent genre as the fallback.
    """
    word_buckets = transform(
        distinct_words("overview"), lambda w: pmod(F.hash(w), _WORD_BUCKETS)
    )
    features = materialize(
        movies.filter(has_text("overview")).select(
            "id",
            _assign_split(array_size(known_genres()) > 0, "unlabelled"),
            *alias_columns(names=known_genres(), words=word_buckets),
        )
    )
    word_count = array_size("words").alias("length")
    examples = _filter_training_rows(features).select(
        "words",
        word_count,
        *alias_columns(genre=explode("names"), share=1 / array_size("names")),
    )
    agg_exprs = alias_columns(
        movies=F.sum("share"), mentions=F.sum(col("share") * col("length"))
    )
    genre_totals = Lookup(examples.groupBy("genre").agg(*agg_exprs), ["genre"])
    word_genre_scores = (
        examples.withColumn("word", explode("words"))
        .groupBy("word", "genre")
        .agg(log1p(F.sum("share") / _WORD_SMOOTHING).alias("evidence"))
    )
    movie_words = features.select("id", word_count, explode("words").alias("word"))
    candidates = (
        Lookup(word_genre_scores, ["word"])
        .join(movie_words, spread_by=["id"])
        .groupBy("id", "length", "genre")
        .agg(F.sum("evidence").alias("evidence"))
    )
    log_normalizer = log(col("mentions") + _WORD_SMOOTHING * _WORD_BUCKETS)
    score = log("movies") + col("evidence") - col("length") * log_normalizer
    predictions = (
        genre_totals.join(candidates, spread_by=["id"])
        .groupBy("id")
        .agg(_argmax("genre", score).alias("best"))
    )
    most_frequent_genre = genre_totals.table.agg(
        _argmax("genre", col("movies"))
    ).scalar()
    return features.join(predictions, "id", "left").select(
        "id", "role", coalesce("best", most_frequent_genre).alias("predicted_genre")
    )


def predict_ratings(movies: DataFrame) -> DataFrame:
    """Predict every movie's rating with ridge regression, imputing one for `unrated` movies."""
    is_rated = col("vote_average").isNotNull() & has_enough_votes()
    features = _build_features(
        movies, _assign_split(is_rated, "unrated"), col("vote_average")
    )
    label_stats = _label_stats(_filter_training_rows(features))
    prediction = lit(label_stats.lowest).cast("double")
    if label_stats.lowest != label_stats.highest:
        prediction = clamp("prediction", 0.0, _MAX_RATING)
        features = _fit_and_predict(
            features, partial(LinearRegression, solver="l-bfgs"), prediction
        )
    return features.select(
        "id", "role", *alias_columns(vote_average="label", predicted_rating=prediction)
    )


def estimate_overexposure(movies: DataFrame) -> DataFrame:
    """Estimate each current movie's overexposure probability (`risk`) with logistic regression."""
    label = when(has_popularity_and_rating(), is_overexposed()).cast("double")
    features = _build_features(
        with_catalog_means(movies),
        _assign_split(has_popularity_and_rating(), "unlabelled"),
        label,
    )
    label_stats = _label_stats(_filter_training_rows(features))
    risk = lit(0.5 if label_stats.lowest is None else label_stats.lowest)
    if label_stats.lowest != label_stats.highest:
        risk = vector_to_array("probability")[1]
        features = _fit_and_predict(features, LogisticRegression, risk)
    return features.select(
        "id", "role", *alias_columns(overexposed=col("label") == 1, risk=risk)
    )


def _build_features(movies: DataFrame, split: Column, label: Column) -> DataFrame:
    """Return `id`, `role`, `label` and `description` (hashed metadata, then L2-normalized words)."""
    stages = [
        HashingTF(inputCol="facts", outputCol="fact_counts", numFeatures=_FACT_BUCKETS),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=_WORD_BUCKETS),
        Normalizer(inputCol="word_counts", outputCol="word_shares"),
        VectorAssembler(
            inputCols=["fact_counts", "word_shares"], outputCol="description"
        ),
    ]
    input_columns = alias_columns(
        label=label, facts=_metadata_terms(), words=distinct_words("overview")
    )
    vectors = PipelineModel(stages).transform(
        movies.select("id", split, *input_columns)
    )
    # Replace the column metadata, or Spark carries thousands of feature names through every plan.
    feature_vector = col("description").alias(
        "description", metadata={"slots": "unnamed"}
    )
    return materialize(vectors.select("id", "role", "label", feature_vector))


def _fit_and_predict(
    features: DataFrame, estimator_factory: Callable[..., Estimator], prediction: Column
) -> DataFrame:
    """Tune word regularization on a validation split, fit on all train rows and score every row."""

    def fit_model(examples: DataFrame, word_scale: float) -> PipelineModel:
        scales = [1.0] * _FACT_BUCKETS + [word_scale] * _WORD_BUCKETS
        scaler = ElementwiseProduct(
            scalingVec=scales, inputCol="description", outputCol="features"
        )
        reg_param = _PRIOR_MOVIES / examples.count()
        estimator = estimator_factory(
            regParam=reg_param, standardization=False, maxIter=_ITERATIONS, tol=1e-4
        )
        return PipelineModel([scaler, estimator.fit(scaler.transform(examples))])

    def compute_validation_mse(word_scale: float) -> float:
        scored = fit_model(train_df.filter(~is_validation), word_scale).transform(
            train_df.filter(is_validation)
        )
        return scored.agg(avg((prediction - col("label")) ** 2)).first()[0] or 0.0

    train_df = _filter_training_rows(features)
    is_validation = xxhash64("id") % _VALIDATION_MODULUS == 0
    label_stats, word_scale = (
        _label_stats(train_df.filter(~is_validation)),
        _WORD_SCALES[0],
    )
    if label_stats.lowest != label_stats.highest:
        trials = [partial(compute_validation_mse, scale) for scale in _WORD_SCALES]
        _, word_scale = min(
            zip(run_concurrently(features.sparkSession, trials), _WORD_SCALES)
        )
    return fit_model(train_df, word_scale).transform(features)


def _argmax(col_name: str, score: Column) -> Column:
    """Return the `col_name` value with the top score, rounded so summation order has no effect."""
    return max_by(col_name, struct(F.round(score, 9), col_name))


def _assign_split(has_label: Column, unlabelled_role: str) -> Column:
    split = when(col("id") % _TEST_MODULUS == 0, "test").otherwise("train")
    return when(has_label, split).otherwise(unlabelled_role).alias("role")


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("role") == "train")


def _label_stats(examples: DataFrame) -> Row:
    """Return the example count and label range. No model can be fit if the label is constant."""
    agg_exprs = alias_columns(
        movies=count("*"), lowest=F.min("label"), highest=F.max("label")
    )
    return examples.agg(*agg_exprs).first()


def _metadata_terms() -> Column:
    """Encode metadata other than the overview as terms such as `genre=Drama` and `decade=199`."""
    release_date = col("release_date").cast("string")
    metadata = {
        "language": col("original_language"),
        "adult": col("adult").cast("string"),
        "decade": substring(release_date, 1, 3),
        "year": substring(release_date, 1, 4),
        "month": substring(release_date, 1, 7),
    }
    return concat(
        transform(known_genres(), lambda genre: concat(lit("genre="), genre)),
        array(
            *(concat_ws("", lit(f"{name}="), value) for name, value in metadata.items())
        ),
    )

"""Character n-gram toxicity classifier, based on Wang and Manning, "Baselines and Bigrams".

Each feature is the square root of an n-gram's rate in a text, scaled by its naive Bayes log-count
ratio, and a logistic regression is trained on those features. Statistically insignificant ratios
are set to zero. Otherwise a text's thousands of neutral n-grams would outweigh its few toxic words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    log,
    struct,
    when,
)
from pyspark.sql.types import StructType

from filmstrata.llm.documents import empty_if_null
from filmstrata.llm.labels import sample_labels
from filmstrata.llm.logistic import sigmoid
from filmstrata.llm.scratch import lean_writes, store
from filmstrata.workspace import get_checkpoint_dir, generate_unique_name

MAX_LABELLED = 20_000
THRESHOLD = 0.5

_NGRAM_LENGTHS = range(3, 10)
_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING = 0.1
# Rates are counts per this many characters. It is also added to each text's length for smoothing.
_RATE_CHARACTERS = 500
# Critical value of the G-test with one degree of freedom at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hash `slots` of the selected n-grams, with coefficients scaled by log-count ratio."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the full text's toxicity probability. Null or empty text uses the intercept."""

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            weighted_sums = [
                self.weights[indices] @ values
                for indices, values in _features(texts, self.slots)
            ]
            return pa.array(sigmoid(np.array(weighted_sums) + self.intercept))

        return predict_proba(empty_if_null(text))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_labelled: int = MAX_LABELLED,
    penalty: float = 20.0,
) -> ToxicityModel:
    """Train on the full text of at most `max_labelled` documents; see `sample_labels`.

    Examples are deduplicated and class weights are balanced. If either class is missing or no
    n-gram is significant, the model predicts the smoothed fraction of toxic examples for every
    text, which is 0.25 for an empty training set.
    """
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    texts = docs.select("doc_id", empty_if_null().alias("text"))
    labelled = texts.join(sample_labels(labels, label, max_labelled), "doc_id").drop(
        "doc_id"
    )
    examples = store(labelled.distinct().repartition(num_partitions, "text"))
    num_toxic, num_examples = examples.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    num_clean = num_examples - num_toxic
    slots, ratios = np.empty(0, np.int64), np.empty(0)
    if num_toxic and num_clean:
        slots, ratios = log_count_ratios(examples, num_toxic, num_clean)
    if not len(slots):
        return ToxicityModel(
            slots, ratios, float(np.log((num_toxic + 0.5) / (num_clean + 1.5)))
        )
    class_weight = when(col("label") == 1, num_clean / num_toxic).otherwise(1.0)
    estimator = LogisticRegression(
        regParam=penalty / (2 * num_clean),
        weightCol="weight",
        standardization=False,
        maxIter=30,
    )
    model = estimator.fit(
        _build_feature_vectors(examples, slots, ratios).withColumn(
            "weight", class_weight
        )
    )
    return ToxicityModel(slots, ratios * model.coefficients.toArray(), model.intercept)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` to every row, overwriting existing columns with those names."""
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` whose text scores below `threshold`, unchanged."""
    return docs.filter(model.score("text") < threshold)


def log_count_ratios(
    examples: DataFrame, num_toxic: int, num_clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select hash slots by a G-test on document frequency and return them with their log ratios.

    All n-grams of all examples are counted. The driver collects at most one row per hash slot.
    """
    doc_frequencies = (
        examples.mapInArrow(
            _count_doc_frequencies, "slot bigint, clean bigint, toxic bigint"
        )
        .groupBy("slot")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    pooled_rate = (col("toxic") + col("clean")) / (num_toxic + num_clean)

    def g_test_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    def deviance(observed: Column, num_docs: int) -> Column:
        return g_test_term(observed, num_docs * pooled_rate) + g_test_term(
            num_docs - observed, num_docs * (1 - pooled_rate)
        )

    def smoothed_log_rate(observed: Column, num_docs: int) -> Column:
        return log((observed + _SMOOTHING) / (num_docs + 2 * _SMOOTHING))

    g_statistic = deviance(col("toxic"), num_toxic) + deviance(col("clean"), num_clean)
    log_ratio = smoothed_log_rate(col("toxic"), num_toxic) - smoothed_log_rate(
        col("clean"), num_clean
    )
    significant_slots = doc_frequencies.filter(
        g_statistic >= _CHI_SQUARE_THRESHOLD
    ).select("slot", log_ratio.alias("ratio"))
    table = significant_slots.toArrow().sort_by("slot")
    return table["slot"].to_numpy(), table["ratio"].to_numpy()


def hash_char_ngrams(text: str) -> np.ndarray:
    """Return the hash slot of every character n-gram in each lowercased, space-padded word."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    code_points = np.maximum(code_points, np.uint32(ord(" ")))
    is_word_char = code_points != ord(" ")
    hashes = (code_points[:-1] * _HASH_MULTIPLIER ^ code_points[1:]) * _HASH_MULTIPLIER
    within_word = np.ones(len(hashes), bool)
    slots = []
    for length in _NGRAM_LENGTHS:
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _HASH_MULTIPLIER
        within_word = within_word[:-1] & is_word_char[length - 2 : -1]
        slots.append(hashes.compress(within_word))
    return np.concatenate(slots) >> (32 - _SLOT_BITS)


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents containing each hash slot within one partition."""
    counts = np.zeros((2, 1 << _SLOT_BITS), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            counts[label][hash_char_ngrams(text.as_py())] += 1
    slots = np.flatnonzero(counts.any(axis=0))
    clean_counts, toxic_counts = counts[:, slots].astype(np.int64, order="C")
    yield pa.record_batch({"slot": slots, "clean": clean_counts, "toxic": toxic_counts})


def _features(
    texts: pa.Array, slots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sparse features as sorted indices into `slots` and unscaled values."""
    is_selected = np.zeros(1 << _SLOT_BITS, bool)
    is_selected[slots] = True
    for value in texts:
        text = value.as_py()
        ngram_slots = hash_char_ngrams(text)
        matched_slots, counts = np.unique(
            ngram_slots[is_selected.take(ngram_slots)], return_counts=True
        )
        yield np.searchsorted(slots, matched_slots), np.sqrt(
            counts / (1 + len(text) / _RATE_CHARACTERS)
        )


def _build_feature_vectors(
    examples: DataFrame, slots: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return `label` and sparse `features`, written to Parquet in Spark ML's VectorUDT layout."""

    @arrow_udf("indices array<int>, values array<double>")
    def compute_scaled_features(texts: pa.Array) -> pa.Array:
        features = list(_features(texts, slots))
        indices = pa.array(
            [idx.astype(np.int32) for idx, _ in features], pa.list_(pa.int32())
        )
        values = pa.array(
            [ratios[idx] * rates for idx, rates in features], pa.list_(pa.float64())
        )
        return pa.StructArray.from_arrays([indices, values], ["indices", "values"])

    sparse_type = lit(0).cast("tinyint").alias("type")
    vector = struct(
        sparse_type, lit(len(slots)).alias("size"), "entries.indices", "entries.values"
    )
    spark = examples.sparkSession
    path = f"{get_checkpoint_dir(spark)}/{generate_unique_name('vectors')}"
    entries = examples.select("label", compute_scaled_features("text").alias("entries"))
    with lean_writes(spark):
        entries.select("label", vector.alias("features")).write.parquet(path)
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return spark.read.schema(schema).parquet(path)

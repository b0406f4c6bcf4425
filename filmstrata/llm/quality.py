"""Document quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses only content features and the other only metadata features. In every round,
each scores all unlabelled documents, and its most confident predictions become pseudo-labels for
the other. Finally, both are calibrated on held-out labels and combined.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    create_map,
    exp,
    explode_outer,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from filmstrata.llm.documents import temp_column_name
from filmstrata.llm.floods import skew_aware_join
from filmstrata.llm.labels import sample_labels
from filmstrata.llm.logistic import Logistic
from filmstrata.llm.quality_views import (
    FULL_SCALE,
    VIEW_DIMENSIONS,
    describe,
    view_matrix,
)
from filmstrata.llm.scratch import store

THRESHOLD = 0.5

_VIEWS = list(VIEW_DIMENSIONS)
_PENALTIES = {"content": 0.01 * FULL_SCALE**2, "metadata": 0.3 * FULL_SCALE**2}
# Hold out one in N labelled documents for calibration, provided that yields enough of each class.
_CALIBRATION_STEP = 4
_MIN_CALIBRATION_SAMPLES = 5
_SAMPLE_FILES = 4
_AVERAGING_MODEL = Logistic(np.full(len(_VIEWS), 1 / len(_VIEWS)))


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings, which also bound the size of the training set.

    The training set has at most `max_labelled` labelled documents, plus at most `per_round`
    pseudo-labelled ones per round and view, each predicted with probability at least `confidence`.
    """

    metadata_columns: Sequence[str] = ("source", "lang")
    label: str = "quality"
    max_labelled: int = 20_000
    rounds: int = 3
    per_round: int = 900
    confidence: float = 0.98


@dataclass(frozen=True)
class QualityModel:
    """One calibrated classifier per view, and the model that combines their log-odds."""

    views: dict[str, Logistic]
    combination: Logistic


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return the probability of good quality for every row of `docs`, including duplicates.

    The output columns are `row_key`, `doc_id`, `content_score`, `metadata_score` and the combined
    `score`. Null text is treated as empty, and a row with a null id as unlabelled. If either class
    has no labels, every row gets the smoothed positive rate, which is 0.5 with no labels at all.
    """
    features = store(describe(docs, config.metadata_columns))
    return apply_model(features, co_train(features, labels, config))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the unmodified rows of `docs` whose `score_quality` score is at least `threshold`."""
    join_key = temp_column_name(docs)
    rejected = score_quality(docs, labels, config).filter(col("score") < threshold)
    rejected_keys = rejected.select(col("row_key").alias(join_key)).distinct()
    return skew_aware_join(docs, rejected_keys, col(join_key), "left_anti")


def co_train(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    """Fit a model on the materialized output of `describe`, which is scanned once per round.

    Each view is fitted in its own task, and only the weights are collected to the driver.
    """
    sample = sample_labels(labels, config.label, config.max_labelled)
    first_row = min_by(struct("label", *_VIEWS), struct("row_key", "metadata")).alias(
        "row"
    )
    examples = features.join(sample, "doc_id").groupBy("doc_id").agg(first_row)
    labelled = store(examples.select("doc_id", "row.*").repartition(_SAMPLE_FILES))
    is_held_out = xxhash64("doc_id") % _CALIBRATION_STEP == 0
    is_positive = col("label") == 1
    conditions = (
        is_positive,
        ~is_positive,
        is_positive & is_held_out,
        ~is_positive & is_held_out,
    )
    n_pos, n_neg, *held_out_counts = labelled.agg(*map(count_if, conditions)).first()
    prior = float(np.log((n_pos + 1) / (n_neg + 1)))
    models = {view: Logistic(np.zeros(VIEW_DIMENSIONS[view]), prior) for view in _VIEWS}
    if not n_pos or not n_neg:
        return QualityModel(models, _AVERAGING_MODEL)

    can_calibrate = min(held_out_counts) >= _MIN_CALIBRATION_SAMPLES
    seed_set = labelled.filter(~is_held_out) if can_calibrate else labelled
    training_set = seed_set.select(lit("labels").alias("teacher"), "label", *_VIEWS)
    models = _refit_views(models, training_set)
    unlabelled = features.join(
        broadcast(labelled.select("doc_id")), "doc_id", "left_anti"
    )
    unlabelled = unlabelled.withColumn("look", xxhash64(*_VIEWS))
    for _ in range(config.rounds):
        pseudo_labels = store(
            _select_pseudo_labels(
                unlabelled, models, n_pos / (n_pos + n_neg), config
            ).repartition(1)
        )
        training_set = training_set.unionByName(pseudo_labels.drop("look"))
        models = _refit_views(models, training_set)
        unlabelled = unlabelled.join(
            broadcast(pseudo_labels.select("look")), "look", "left_anti"
        )
    if not can_calibrate:
        return QualityModel(models, _AVERAGING_MODEL)
    return _calibrate(models, labelled.filter(is_held_out))


def apply_model(features: DataFrame, model: QualityModel) -> DataFrame:
    """Score any output of `describe`, returning the same columns as `score_quality`."""
    log_odds = features.withColumns(
        {view: _log_odds(model.views[view], view) for view in _VIEWS}
    )
    weighted = (
        col(view) * weight for view, weight in zip(_VIEWS, model.combination.weights)
    )
    return log_odds.select(
        "row_key",
        "doc_id",
        *(_sigmoid_column(col(view)).alias(f"{view}_score") for view in _VIEWS),
        _sigmoid_column(sum(weighted, lit(model.combination.intercept))).alias("score"),
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, Logistic],
    positive_rate: float,
    config: CoTrainingConfig,
) -> DataFrame:
    """Select each `teacher` view's most confident predictions, preserving the class ratio.

    A prediction is skipped if the other view disagrees with higher confidence. Candidates are
    hashed into one bucket per requested pseudo-label, and the most confident in each is selected.
    This needs only a plain aggregation, and documents with identical features fill just one bucket.
    """
    log_odds_map = create_map(
        *(part for v in _VIEWS for part in (lit(v), _log_odds(models[v], v)))
    )
    # With a plain `explode`, Spark adds a filter on the map, which scores every document again.
    predictions = unlabelled.withColumn("opinions", log_odds_map).select(
        "*", explode_outer("opinions").alias("teacher", "odds")
    )
    matches_ensemble = col("odds") * sum(col("opinions")[view] for view in _VIEWS) > 0
    is_confident = _sigmoid_column(F.abs("odds")) >= config.confidence
    candidates = predictions.filter(is_confident & matches_ensemble).withColumn(
        "label", (col("odds") > 0).cast("int")
    )
    class_prior = when(col("label") == 1, positive_rate).otherwise(1 - positive_rate)
    bucket = pmod("look", greatest(floor(class_prior * config.per_round), lit(1)))
    top_row = max_by(struct("look", *_VIEWS), struct(F.abs("odds"), "look")).alias(
        "surest"
    )
    selected = candidates.groupBy("teacher", "label", bucket).agg(top_row)
    return selected.select("teacher", "label", "surest.*")


def _refit_views(
    models: dict[str, Logistic], training_set: DataFrame
) -> dict[str, Logistic]:
    """Refit each view's classifier on the training set, excluding its own pseudo-labels."""

    def fit(examples: pa.Table) -> dict[str, Logistic]:
        view = examples["task"][0].as_py()
        features = view_matrix(examples["features"], view)
        targets = examples["label"].to_numpy()
        return {view: models[view].refitted(features, targets, _PENALTIES[view])}

    by_view = training_set.unpivot(["teacher", "label"], _VIEWS, "task", "features")
    return _fit_per_task(by_view.filter(col("task") != col("teacher")), fit)


def _calibrate(models: dict[str, Logistic], held_out: DataFrame) -> QualityModel:
    """Fold Platt scaling into each view's weights, then fit the model that combines the views."""

    def fit(examples: pa.Table) -> dict[str, Logistic]:
        targets = _platt_targets(examples["label"].to_numpy())
        fitted = {}
        columns = []
        for view, model in models.items():
            log_odds = model.log_odds(view_matrix(examples[view], view))[:, None]
            calibrator = Logistic(np.zeros(1)).refitted(log_odds, targets, penalty=1e-3)
            slope, bias = calibrator.coefficients()
            fitted[view] = Logistic(
                slope * model.weights, slope * model.intercept + bias
            )
            columns.append(calibrator.log_odds(log_odds))
        return fitted | {
            "both": _AVERAGING_MODEL.refitted(
                np.column_stack(columns), targets, penalty=1.0
            )
        }

    calibrated = _fit_per_task(held_out.withColumn("task", lit("calibration")), fit)
    return QualityModel({view: calibrated[view] for view in _VIEWS}, calibrated["both"])


def _fit_per_task(
    sample: DataFrame, fit: Callable[[pa.Table], dict[str, Logistic]]
) -> dict[str, Logistic]:
    """Run `fit` on each `task` group of a bounded sample and collect the models by name."""

    def fit_group(rows: pa.Table) -> pa.Table:
        models = fit(rows)
        coefficients = [model.coefficients() for model in models.values()]
        return pa.table({"name": list(models), "coefficients": coefficients})

    fitted = sample.groupBy("task").applyInArrow(
        fit_group, "name string, coefficients array<double>"
    )
    return {name: Logistic.of(coefficients) for name, coefficients in fitted.collect()}


def _platt_targets(labels: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed targets, which avoid probabilities of 0 and 1 on separable data."""
    n_neg, n_pos = np.bincount(labels, minlength=2)
    return np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))


def _log_odds(model: Logistic, view: str) -> Column:
    @arrow_udf("double")
    def log_odds(features: pa.Array) -> pa.Array:
        return pa.array(model.log_odds(view_matrix(features, view)))

    return log_odds(view)


def _sigmoid_column(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))

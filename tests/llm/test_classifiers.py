"""The two classifiers on held-out documents. The insults and the junk are made up for the tests."""

from random import Random
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from filmstrata.llm import quality, queries
from filmstrata.llm.labels import sample_labels
from filmstrata.llm.quality import (
    CoTrainingConfig,
    apply_model,
    co_train,
    drop_low_quality,
    score_quality,
)
from filmstrata.llm.quality_views import describe
from filmstrata.llm.toxicity import (
    drop_toxic,
    hash_char_ngrams,
    log_count_ratios,
    train_toxicity,
    with_toxicity,
)
from filmstrata.sources.dataset import table_path
from filmstrata.workspace import materialize_to_parquet
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.rows import make_df

PAGES_SCHEMA = "doc_id bigint, text string, source string, lang string"
TOXIC_TEXT = "Zorgwump, you blixfud!"


def make_labels_df(spark, label_col, values):
    return make_df(spark, f"doc_id bigint, {label_col} int", list(enumerate(values)))


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = Random(1)
    texts = [generate_text(rng, rng.randrange(5, 200)) for _ in range(200)]
    texts[:40] = [f"{text} {TOXIC_TEXT}" for text in texts[:40]]
    labels = make_labels_df(spark, "toxic", [1] * 40 + [0] * 160)
    return train_toxicity(
        with_extra_columns(
            make_documents_df(spark, enumerate(texts)), "label", "toxic"
        ),
        labels,
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_is_high_for_both_classes(spark, large_sample, query, label):
    scores = query(spark, large_sample).toArrow().to_pandas()
    assert (
        scores.doc_id.is_unique
        and len(scores) == 10_000
        and scores.score.between(0, 1).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(table_path(large_sample, "labels"))
    )
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() > 0.985
        and is_correct.groupby(held_out[label]).mean().min() > 0.9
    )
    assert np.mean((held_out.score - held_out[label]) ** 2) < 0.01


def test_sample_labels_drops_invalid_and_conflicting_labels_and_respects_limit(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (6, 0),
    ]
    labels = make_df(spark, "doc_id bigint, toxic int", rows)
    assert_same_rows(sample_labels(labels, "toxic", 9), [(1, 1), (5, 0), (6, 0)])
    assert sample_labels(labels, "toxic", 2).count() == 2


def test_features_are_scaled_by_log_count_ratio(spark):
    rows = (
        [("x x", 1)] * 15
        + [("y", 1)] * 5
        + [("x", 0)]
        + [("y", 0)] * 10
        + [("", 0)] * 29
    )
    ratios = dict(
        zip(*log_count_ratios(make_df(spark, "text string, label int", rows), 20, 40))
    )
    assert ratios[hash_char_ngrams("x")[0]] == pytest.approx(
        np.log(15.1 / 20.2 / (1.1 / 40.2))
    )
    assert hash_char_ngrams("y")[0] not in ratios


def test_detects_toxicity_at_end_of_long_text(spark, toxicity):
    long_text = generate_text(Random(2), 100_000)
    clean_rows = [(None, text) for text in [*EDGE_CASE_TEXTS * 2, long_text]]
    toxic_suffix = f"\n{TOXIC_TEXT.upper()}" * 1000
    docs = with_extra_columns(
        make_documents_df(spark, [*clean_rows, (1, long_text + toxic_suffix)]), "score"
    )
    assert_same_rows(
        drop_toxic(docs, toxicity), [(*row, "score") for row in clean_rows]
    )
    scored = with_toxicity(docs, toxicity).collect()
    assert all(
        0 < row.score < 1 and row.predicted == (row.doc_id == 1) for row in scored
    )
    assert with_toxicity(make_documents_df(spark, []), toxicity).isEmpty()


@pytest.mark.parametrize(
    "values, score", [([], 1 / 4), ([0, 0], 1 / 8), ([0, 1], 3 / 8)]
)
def test_scores_as_non_toxic_with_insufficient_training_data(spark, values, score):
    docs = make_documents_df(spark, [(0, None), (1, "b")])
    model = train_toxicity(docs, make_labels_df(spark, "toxic", values))
    assert_same_rows(with_toxicity(docs, model).select("score"), [(score,)] * 2)


def test_content_view_learns_unlabeled_spam_type_from_metadata_pseudo_labels(spark):
    rng = Random(1)

    def make_page(kind, source):
        text = generate_text(rng, 60)
        garbled = (text[:100].upper() + text[100:]).replace("n", "7")
        return (
            {"good": text, "shouting": text.upper(), "garbled": garbled}[kind],
            source,
            None,
        )

    specs = [("good", "press"), ("shouting", "farm")] * 100
    specs += [("good", "press"), ("garbled", "farm")] * 100 + [
        ("garbled", "press")
    ] * 20
    pages = make_df(
        spark, PAGES_SCHEMA, [(id, *make_page(*spec)) for id, spec in enumerate(specs)]
    )
    features = materialize_to_parquet(describe(pages, ["source", "lang"]))

    def compute_content_scores(rounds):
        config = CoTrainingConfig(rounds=rounds, per_round=100, confidence=0.9)
        labels = make_labels_df(spark, "quality", [1, 0] * 100)
        model = co_train(features.where("doc_id < 400"), labels, config)
        held_out = apply_model(features, model).where("doc_id >= 400")
        return [row.content_score for row in held_out.collect()]

    assert min(compute_content_scores(0)) > 0.5 > max(compute_content_scores(2))


def test_co_training_round_uses_one_python_worker_per_task(spark, capsys):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(id, text, None, None) for id, text in enumerate(EDGE_CASE_TEXTS)],
    )
    features = materialize_to_parquet(describe(pages, ["source"]))
    with patch.object(quality, "store", side_effect=quality.store) as store_spy:
        co_train(
            features,
            make_labels_df(spark, "quality", [0, 1]),
            CoTrainingConfig(rounds=1),
        )
    store_spy.call_args.args[0].explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_drop_low_quality_handles_edge_case_long_and_duplicate_pages(
    spark, as_if_large
):
    rng = Random(1)
    texts = [generate_text(rng, rng.randrange(5, 300)) for _ in range(120)]
    texts = [text if id % 4 else "BUY!!! " * len(text) for id, text in enumerate(texts)]
    labels = make_labels_df(spark, "quality", [int(id % 4 > 0) for id in range(100)])
    rows = [
        (id, text, None, "en")
        for id, text in enumerate([*texts, "", generate_text(rng, 100_000)])
    ]
    rows += [
        rows[1],
        rows[4],
        (1, texts[0], None, None),
        (None, texts[2], "press", None),
    ]
    edge_case_rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS]
    pages = with_extra_columns(
        make_df(spark, PAGES_SCHEMA, rows + edge_case_rows),
        "score",
        "label",
        "content",
        "row_key",
    )

    filtered = drop_low_quality(pages, labels, CoTrainingConfig(rounds=1))
    assert filtered.columns == pages.columns
    actual = [row[:4] for row in filtered.collect() if row.text not in EDGE_CASE_TEXTS]
    assert_same_rows(actual, [row for row in rows if row[1] and "BUY" not in row[1]])


@pytest.mark.parametrize("values, score", [([], 1 / 2), ([1, 1], 3 / 4)])
def test_quality_score_falls_back_to_prior_without_both_classes(spark, values, score):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(id, text, None, None) for id, text in enumerate(EDGE_CASE_TEXTS)],
    )
    scores = score_quality(pages, make_labels_df(spark, "quality", values)).select(
        "score"
    )
    assert_same_rows(scores, [(score,)] * len(EDGE_CASE_TEXTS))

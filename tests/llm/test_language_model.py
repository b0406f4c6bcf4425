"""Test the sharded Katz backoff model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest

from filmstrata.llm import queries
from filmstrata.llm.katz import compute_discounts, train_katz
from filmstrata.llm.lm_scoring import score_documents
from filmstrata.llm.ngram_tables import Entries
from filmstrata.llm.parcels import serialize_array, deserialize_array
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)


def ngrams(text, order):
    tokens = ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return list(zip(*(tokens[start:] for start in range(order))))


def build_reference_katz_model(texts, order):
    """Return a function that computes the Katz backoff probability of an n-gram."""
    if not order:
        vocabulary = {gram for text in texts for gram in ngrams(text, 1)}
        return lambda gram: float(gram not in vocabulary)
    lower_order_model = build_reference_katz_model(texts, order - 1)
    counts = Counter(gram for text in texts for gram in ngrams(text, order))
    discounts = compute_discounts(Counter(counts.values()), 5)
    successors = defaultdict(list)
    discounted = {
        gram: count * discounts[min(count, 6)] for gram, count in counts.items()
    }
    for gram in counts:
        successors[gram[:-1]].append(gram)

    @cache
    def compute_total_and_backoff(history):
        total, mass = (
            sum(table[gram] for gram in successors[history])
            for table in (counts, discounted)
        )
        total += total == mass
        lower_order_mass = sum(
            lower_order_model(gram[1:] or gram) for gram in successors[history]
        )
        return total, (1 - mass / total) / (1 - lower_order_mass)

    def probability(gram):
        total, backoff = compute_total_and_backoff(gram[:-1])
        return (
            discounted[gram] / total
            if gram in discounted
            else backoff * lower_order_model(gram[1:] or gram)
        )

    return probability


def compute_expected_scores(training, rows, order):
    probability = build_reference_katz_model(training, order)
    counts = Counter(gram for text in training for gram in ngrams(text, 1))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for id, text in rows:
        token_counts = [counts[gram] for gram in ngrams(text, 1)]
        base_score = sum(math.log10((count + 0.5) / total) for count in token_counts)
        score = sum(math.log10(probability(gram)) for gram in ngrams(text, order))
        yield id, len(token_counts), sum(map(bool, token_counts)), base_score, score


@pytest.fixture(scope="module")
def training():
    rng = Random(1)
    texts = [generate_text(rng, rng.randrange(40)) for _ in range(300)]
    return [*texts, *texts[:9], *EDGE_CASE_TEXTS, "la " * 3000]


@pytest.fixture(scope="module")
def trigrams(spark, training):
    return train_katz(make_documents_df(spark, enumerate(training)), order=3, shards=7)


def read_shards(table):
    for row in table.rows.drop("shard").collect():
        yield {name: deserialize_array(value) for name, value in row.asDict().items()}


def test_mass_freed_by_discounts_equals_singleton_count():
    count_of_counts = {1: 10_000, 2: 3_000, 3: 1_500, 4: 900, 5: 620, 6: 450, 90: 2}
    discounts = compute_discounts(count_of_counts, 5)
    assert discounts[1] == pytest.approx((2 * 3_000 / 10_000 - 0.27) / 0.73)
    freed_mass = sum(
        count * count_of_counts[count] * (1 - discounts[count]) for count in range(1, 7)
    )
    assert freed_mass == pytest.approx(count_of_counts[1])
    assert (
        set(compute_discounts({1: 2, 2: 50}, 5)) == set(compute_discounts({}, 5)) == {1}
    )


def test_trigram_scores_match_reference_for_edge_case_long_and_duplicate_rows(
    spark, training, trigrams
):
    rng = Random(2)
    texts = [
        *training[-30:],
        *(generate_text(rng, 30) for _ in range(30)),
        generate_text(rng, 60_000),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "an er"),
        (None, "an"),
        (None, "er"),
        (-9, "on"),
    ]
    docs = with_extra_columns(
        make_documents_df(spark, rows), "id", "variant", "score", "size"
    )
    assert_same_rows(
        score_documents(docs, trigrams), compute_expected_scores(training, rows, 3)
    )


def test_stored_probabilities_sum_to_one_per_history(trigrams):
    shards = [list(read_shards(table)) for table in trigrams.tables]
    tables = [Entries() for _ in shards]
    for index, table_shards in enumerate(shards):
        for shard in table_shards:
            tables[index] = tables[index].including(Entries.of(shard))
    unknown = np.array([2**63 + 5], np.uint64)
    words = np.concatenate([unknown, *(shard["words"] for shard in shards[0])])
    for history in np.hstack([shard["histories"] for shard in shards[2]]).T[::20]:
        grams = np.vstack([np.repeat(history[:, None], len(words), axis=1), words])
        probability = (words == unknown) * 1.0
        for order, table in enumerate(tables, 1):
            stored_prob = table.probability(grams[-order:])
            probability = np.where(
                stored_prob > 0,
                stored_prob,
                table.backoff(grams[-order:-1]) * probability,
            )
            assert probability.sum() == pytest.approx(1, abs=1e-12)


def test_skewed_history_is_split_across_shards(spark):
    texts = [f"the w{i} x{i % 3}" for i in range(3000)]
    bigrams = train_katz(make_documents_df(spark, enumerate(texts)), shards=8).tables[1]
    assert max(shard["successors"].max() for shard in read_shards(bigrams)) < 1000


def test_query_trains_only_on_training_fold(spark, sample, sample_texts):
    held_out = {id: zlib.crc32(str(id).encode()) % 5 == 1 for id in sample_texts}
    training = [text for id, text in sample_texts.items() if not held_out[id]]
    n_training_tokens = sum(len(ngrams(text, 1)) for text in training)
    expected = [
        (id, held_out[id], n_tokens, n_known, n_training_tokens, base_score, score)
        for id, n_tokens, n_known, base_score, score in compute_expected_scores(
            training, sample_texts.items(), 2
        )
    ]
    rows = queries.language_model_scores(spark, sample).collect()
    assert_same_rows(rows, expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = train_katz(make_documents_df(spark, []), shards=2)
    assert_same_rows(
        score_documents(make_documents_df(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert score_documents(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "array",
    [
        np.array([[-1, 2**40], [3, 4]]),
        np.array([0.1, np.inf]),
        np.empty((0, 3), "u8"),
        np.empty(0),
    ],
)
def test_array_serialization_round_trips(array):
    np.testing.assert_array_equal(
        deserialize_array(serialize_array(array)), array, strict=True
    )

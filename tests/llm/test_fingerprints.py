"""Test one-permutation MinHash against exact Jaccard similarity."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from filmstrata.llm import fingerprints
from filmstrata.llm.fingerprints import OnePermutationMinHash
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, with_extra_columns
from tests.rows import make_df


def jaccard(left, right):
    left_shingles, right_shingles = (
        set(zip(*(text.split()[start:] for start in range(5))))
        for text in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def estimate_similarities(spark, minhash, pairs):
    similarity = minhash.likeness(
        minhash.fingerprint("one"), minhash.fingerprint("two")
    )
    rows = make_df(spark, "one string, two string", pairs).select(similarity).collect()
    return np.array([row[0] for row in rows])


@pytest.mark.parametrize("words, bits", [(8, 4), (40, 4), (600, 4), (40, 1)])
def test_similarity_estimate_is_unbiased_for_sparse_and_dense_bins(spark, words, bits):
    rng, pairs = Random(words), []
    for _ in range(300):
        tokens = [str(rng.random()) for _ in range(words + words // 4)]
        pairs.append((" ".join(tokens[:words]), " ".join(tokens[-words:])))
    errors = estimate_similarities(
        spark, OnePermutationMinHash(bits=bits), pairs
    ) - jaccard(*pairs[0])
    assert abs(errors.mean()) < 0.015
    assert errors.std() < (0.065 if bits == 4 else 0.095)


def test_densification_fast_path_matches_fallback(spark, monkeypatch):
    docs = make_documents_df(
        spark, [(size, " ".join(map(str, range(size)))) for size in (6, 30, 200)]
    )
    baseline = docs.select(OnePermutationMinHash().fingerprint("text")).collect()
    monkeypatch.setattr(fingerprints, "_QUICK_PROBES", 0)
    assert (
        docs.select(OnePermutationMinHash().fingerprint("text")).collect() == baseline
    )


def test_unrelated_short_texts_have_low_similarity(spark):
    pairs = [(f"left {i}", f"right {i}") for i in range(200)]
    similarities = estimate_similarities(spark, OnePermutationMinHash(), pairs)
    assert 0 <= similarities.min() and similarities.max() < 0.12


def test_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(200_000)]
    pairs = [
        (" ".join(words), " ".join(half)) for half in (words[:100_000], words[100_000:])
    ]
    assert estimate_similarities(
        spark, OnePermutationMinHash(), pairs
    ) == pytest.approx([0.5, 0.5], abs=0.15)


def test_edge_case_and_duplicate_rows_get_fixed_size_fingerprints(spark):
    minhash = OnePermutationMinHash()
    texts = [*EDGE_CASE_TEXTS, " ONE\n"]
    docs = with_extra_columns(
        make_documents_df(spark, [(None, text) for text in texts * 2]), "x", "y", "x_1"
    )
    signatures = [
        tuple(row[0]) for row in docs.select(minhash.fingerprint("text")).collect()
    ]
    by_text = dict(zip(texts, signatures))
    assert signatures[: len(texts)] == signatures[len(texts) :]
    assert by_text[None] == by_text[""] == by_text[EDGE_CASE_TEXTS[2]]
    assert by_text["one"] == by_text[" ONE\n"]
    assert len(set(signatures)) == len(texts) - 3 and {
        len(sig) for sig in signatures
    } == {8}
    assert docs.limit(0).select(minhash.fingerprint("text")).isEmpty()
    null_signature = lit(None).cast("array<bigint>")
    assert (
        docs.select(
            minhash.likeness(minhash.fingerprint("text"), null_signature)
        ).first()[0]
        is None
    )


@pytest.mark.parametrize(
    "settings", [{"bins": 100}, {"bins": 8}, {"bits": 3}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        OnePermutationMinHash(**settings)

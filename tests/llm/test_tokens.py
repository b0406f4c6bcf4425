"""Test token encoding, decoding and counting against the `tiktoken` and `tokenizers` libraries."""

import base64
import hashlib
import json
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.llm import queries
from filmstrata.llm.bpe import decode, encode
from filmstrata.llm.merge_tree import MergeTable
from filmstrata.llm.pre_tokens import BYTE_LEVEL_PATTERN, TOKEN_ID_DTYPE
from filmstrata.llm.ragged import lengths_to_offsets
from filmstrata.llm.token_counts import find_single_token_strings, with_token_counts
from filmstrata.llm.vocabulary import read_ranks, read_tokenizer, tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.rows import make_df

LONG_TEXTS = ["ab" * 20_000, " " * 5_000 + "x", generate_text(Random(1), 50_000)]


def build_tiktoken_encoding(name):
    entries = map(bytes.split, tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def packed(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def encode_with_vocabulary(vocabulary, texts):
    pre_tokens = vocabulary.pre_tokens(pa.array(texts, pa.string()))
    return pre_tokens.joined(vocabulary.encode_pieces(pre_tokens.distinct)).to_pylist()


def generate_fuzz_texts(count):
    """Generate random texts from pre-tokenization edge cases and code points across Unicode."""
    rng = Random(count)
    fragments = [*" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301'.sA1é…Σ"]
    fragments += ["  ", "'ll", "<|endoftext|>"]
    code_points = [*range(0xD800), *range(0xE000, 0x33500)]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]
    return texts + [
        f"a{chr(code_point)}'s 1{chr(code_point)}'d"
        for code_point in rng.sample(code_points, count)
    ]


@settings(deadline=None, max_examples=60, database=None)
@given(st.randoms(use_true_random=True), st.sampled_from([1, 80]))
def test_merges_leftmost_lowest_rank_pair_first(rng, num_copies):
    pairs = [(rng.randrange(3 + rank), rng.randrange(3 + rank)) for rank in range(12)]
    ranks = dict(zip(pairs, rng.sample(range(12), 12)))

    def merge_by_linear_scan(symbols):
        while candidates := [
            (ranks[p], i) for i, p in enumerate(pairwise(symbols)) if p in ranks
        ]:
            rank, i = min(candidates)
            symbols = [*symbols[:i], 3 + rank, *symbols[i + 2 :]]
        return symbols

    sequences = [
        rng.choices(range(3), k=rng.randrange(34)) for _ in range(5)
    ] * num_copies
    table = MergeTable((*pair, rank, 3 + rank) for pair, rank in ranks.items())
    ids, offsets = table.merge(
        np.array(sum(sequences, [])), lengths_to_offsets(list(map(len, sequences)))
    )
    assert [merged.tolist() for merged in np.split(ids, offsets[1:-1])] == list(
        map(merge_by_linear_scan, sequences)
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(name):
    texts = generate_fuzz_texts(5_000)
    reference = build_tiktoken_encoding(name)
    expected = [packed(reference.encode_ordinary(text)) for text in texts]
    assert encode_with_vocabulary(read_ranks(tokenizer_path(name)), texts) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokenizer_file_encoding_matches_tokenizers_library(name, library_ids):
    texts = generate_fuzz_texts(5_000)
    expected = list(map(packed, library_ids(name, texts)))
    assert (
        encode_with_vocabulary(read_tokenizer(tokenizer_path(name)), texts) == expected
    )


def test_round_trips_edge_case_long_and_duplicate_texts(spark):
    name = "byte_bpe_50k.tiktoken"
    vocabulary = read_ranks(tokenizer_path(name))
    reference = build_tiktoken_encoding(name)
    texts = EDGE_CASE_TEXTS * 2 + LONG_TEXTS
    docs_df = with_extra_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "ids"
    )
    encoded_df = docs_df.select(encode("text", vocabulary).alias("ids"))
    expected = [
        (packed(reference.encode_ordinary(t or "")), (t or "").encode()) for t in texts
    ]
    assert_same_rows(encoded_df.select("ids", decode("ids", vocabulary)), expected)
    assert (
        make_documents_df(spark, [])
        .select(decode(encode("text", vocabulary), vocabulary))
        .isEmpty()
    )
    assert (
        make_df(spark, "ids binary", [(None,)])
        .select(decode("ids", vocabulary))
        .first()[0]
        == b""
    )


def test_round_trip_query_matches_tiktoken(spark, sample, sample_texts):
    reference = build_tiktoken_encoding("byte_bpe_50k.tiktoken")
    expected = []
    for id, text in sample_texts.items():
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed(ids), text.encode())
        )
        expected.append((id, len(ids), *digests))
    assert_same_rows(queries.encoding_round_trip(spark, sample), expected)


def test_token_counts_query_matches_tokenizers_library(
    spark, sample, sample_texts, library_ids
):
    counts = map(len, library_ids("word_bpe_49k.json", sample_texts.values()))
    expected = [
        (id, len(text.encode()), count, count > 2048)
        for (id, text), count in zip(sample_texts.items(), counts)
    ]
    assert_same_rows(queries.token_counts(spark, sample), expected)


def test_counts_tokens_in_edge_case_long_and_duplicate_texts(spark, library_ids):
    name = "word_bpe_49k.json"
    texts = EDGE_CASE_TEXTS * 2 + LONG_TEXTS
    vocabulary = read_tokenizer(tokenizer_path(name))
    docs_df = with_extra_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "n_tokens", "kept"
    )
    counts_df = with_token_counts(docs_df, vocabulary, limit=1).select(
        "n_tokens", "over_limit", "kept"
    )
    expected_counts = map(len, library_ids(name, texts))
    assert_same_rows(
        counts_df, [(count, count > 1, "kept") for count in expected_counts]
    )
    assert with_token_counts(make_documents_df(spark, []), vocabulary).isEmpty()


def test_single_token_strings_exclude_entries_unreachable_by_merges(tmp_path):
    config = json.loads(tokenizer_path("byte_bpe_50k.json").read_text("utf-8"))
    base_vocab = {
        token: id for token, id in config["model"]["vocab"].items() if len(token) == 1
    }
    config["added_tokens"] = []
    config["model"]["vocab"] = base_vocab | {"bc": 256, "ab": 257, "abc": 258}
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    (tmp_path / "small.json").write_text(json.dumps(config))
    single_tokens = find_single_token_strings(
        read_tokenizer(tmp_path / "small.json")
    ).to_pylist()
    assert {token for token in single_tokens if len(token) > 1} == {b"ab", b"bc"}

    config["normalizer"] = {"type": "NFKD"}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        read_tokenizer(tmp_path / "other.json")

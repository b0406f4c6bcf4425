"""Test sequence packing against brute-force subset sums and with an exact round trip."""

import zlib
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.llm import queries
from filmstrata.llm.packing import (
    assemble_sequences,
    chunk_documents,
    minimum_slack_bins,
    pack_chunks,
)
from filmstrata.llm.pre_tokens import TOKEN_ID_DTYPE
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.rows import make_df

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def compute_expected_pieces(encoded_docs, capacity):
    for doc_id, token_ids in encoded_docs:
        token_ids = np.array([*token_ids, 0], TOKEN_ID_DTYPE)
        ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def validate_and_count_sequences(packed, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    rows = packed.sort_values(["sequence_id", "offset"])
    lengths = rows.groupby("sequence_id").length
    assert (lengths.cumsum() - rows.length == rows.offset).all()
    assert lengths.sum().max() <= capacity
    return lengths.ngroups


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=4))
def test_each_bin_minimizes_slack_for_remaining_chunks(histogram):
    remaining = Counter(histogram)
    for combination, repeats in minimum_slack_bins(histogram, 30):
        for _ in range(repeats):
            choices = product(
                *(range(0, length * n + 1, length) for length, n in remaining.items())
            )
            assert sum(combination.elements()) == max(
                t for t in map(sum, choices) if t <= 30
            )
            assert combination <= remaining
            remaining -= combination
    assert not remaining


def test_query_packs_sample_close_to_lower_bound(
    spark, sample, sample_texts, library_ids
):
    packed = queries.packed_pieces(spark, sample).toArrow().to_pandas()
    encoded_docs = zip(
        sample_texts, library_ids("byte_bpe_50k.json", sample_texts.values())
    )
    expected = [
        (*chunk, zlib.crc32(content))
        for *chunk, content in compute_expected_pieces(encoded_docs, 2048)
    ]
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert_same_rows(packed[columns].values.tolist(), expected)
    assert (
        validate_and_count_sequences(packed, 2048) <= 1.01 * packed.length.sum() / 2048
    )


def test_packing_round_trips_edge_case_and_long_texts(
    spark, as_if_large, byte_vocabulary, library_ids
):
    boundary_texts = [" a" * n_tokens for n_tokens in (15, 16, 31)]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *boundary_texts, generate_text(Random(1), 5_000)]
        ),
        (3, "one"),
        (None, "two"),
    ]
    docs = with_extra_columns(make_documents_df(spark, rows), "ids")
    packed = pack_chunks(chunk_documents(docs, byte_vocabulary, capacity=16), 16)
    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    }
    unpacked_chunks = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed.collect()
    ]
    doc_ids, texts = zip(*rows)
    encoded_docs = zip(doc_ids, library_ids("byte_bpe_50k.json", texts))
    assert_same_rows(unpacked_chunks, compute_expected_pieces(encoded_docs, 16))


def test_packs_chunks_with_skewed_length_distribution(spark, as_if_large):
    rows = [(id, 0, 3) for id in range(900)] + [(7, 0, 1)] * 300
    names = ("rank", "row", "share", "times", "offset")
    packed = (
        pack_chunks(with_extra_columns(make_df(spark, PIECES_SCHEMA, rows), *names), 10)
        .toArrow()
        .to_pandas()
    )
    assert len(packed) == len(rows) and set(packed["rank"]) == {"rank"}
    assert validate_and_count_sequences(packed, 10) == 300


def test_empty_input_returns_no_sequences(spark, byte_vocabulary):
    chunks = chunk_documents(make_documents_df(spark, []), byte_vocabulary)
    assert assemble_sequences(pack_chunks(chunks)).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_chunks(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 10)

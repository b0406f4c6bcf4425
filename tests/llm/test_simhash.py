"""Test SimHash grouping against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from filmstrata.llm import queries
from filmstrata.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.rows import make_df


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def find_connected_components(ids, fingerprints, max_distance=4):
    hashes = np.array(fingerprints, "u8")
    labels = np.array(ids)
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    while (
        labels != (new_labels := np.where(adjacency, labels, max(ids)).min(axis=1))
    ).any():
        labels = new_labels
    return labels.tolist()


def test_near_duplicates_query_matches_brute_force(spark, sample, sample_texts):
    ids = list(sample_texts)
    fingerprints = list(map(fingerprint, sample_texts.values()))
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        find_connected_components(ids, fingerprints),
    )
    assert_same_rows(queries.near_duplicates(spark, sample), expected)


@pytest.mark.parametrize("distance, longest_list", [(4, 4096), (4, 20), (6, 20)])
def test_grouping_handles_transitive_matches_and_skewed_buckets(
    spark, as_if_large, distance, longest_list
):
    rng = Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    fingerprints += [fingerprints[0] ^ rng.getrandbits(24) << 40 for _ in range(150)]
    for _ in range(500):
        changed_bytes = rng.sample(
            range(8), rng.choice([0, distance, distance, distance + 1])
        )
        flip_mask = sum(1 << 8 * byte + rng.randrange(8) for byte in changed_bytes)
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    ids = rng.sample(range(-500, 500), len(fingerprints))
    fingerprints_df = make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        list(zip(ids, map(signed, fingerprints))),
    )
    groups_df = group_fingerprints(fingerprints_df, distance, longest_list).drop(
        "fingerprint"
    )
    assert_same_rows(
        groups_df, zip(ids, find_connected_components(ids, fingerprints, distance))
    )


def test_groups_edge_case_long_and_duplicate_documents(spark):
    long_text = generate_text(Random(1), 100_000)
    ids, texts = zip(
        *enumerate([*EDGE_CASE_TEXTS, long_text, f"{long_text} more", "ONE"]),
        (3, "one"),
    )
    fingerprints = list(map(fingerprint, texts))
    expected = list(
        zip(
            ids, map(signed, fingerprints), find_connected_components(ids, fingerprints)
        )
    )
    expected += [(None, 0, 0), (None, signed(fingerprint("alone")), None)]
    docs_df = make_documents_df(spark, [*zip(ids, texts), (None, ""), (None, "alone")])
    assert_same_rows(
        near_duplicate_groups(with_extra_columns(docs_df, "fingerprint", "root")),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (3, "A"),
        (2, "b"),
        (None, "c"),
        (4, "c"),
        (6, None),
        (7, ""),
    ]
    extra_columns = ("key", "root", "first", "fingerprint")
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(make_documents_df(spark, rows), *extra_columns)
    )
    expected = [(2, "a"), (2, "b"), (None, "c"), (6, None)]
    assert_same_rows(deduplicated_df, [(*row, *extra_columns) for row in expected])


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()

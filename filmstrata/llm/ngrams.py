"""Extract n-grams of integer word codes from text.

N-grams are stored as a matrix with one column per n-gram. The last row holds the predicted token
and the rows above it hold the history. A word's code is its 63-bit hash, which a `Lexicon` may
replace with a small integer.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from filmstrata.llm.ragged import lengths_to_offsets, row_sums

START, END = 0, 1

_HASHED_FLAG = np.uint64(1 << 63)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Lexicon:
    """Maps the most frequent words to small codes. Improves compression; never affects results."""

    def __init__(self, codes_by_frequency: np.ndarray = np.empty(0, np.uint64)):
        self._codes = pd.Index(codes_by_frequency[codes_by_frequency >= _HASHED_FLAG])

    def shortened(self, codes: np.ndarray) -> np.ndarray:
        indices = self._codes.get_indexer(codes.ravel()).reshape(codes.shape)
        return np.where(indices < 0, codes, (indices + END + 1).astype(np.uint64))


def extract_ngrams(
    texts: pa.Array, order: int, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per token, and the token count of each text.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with `END`. Histories
    at the start of a text are left-padded with `START`.
    """
    tokens, lengths = _encode_words(texts, lexicon)
    # Arrow's pool would otherwise retain the memory of the split words, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    ngrams = np.empty((order, len(tokens) + len(texts)), np.uint64)
    ngrams[-1] = np.insert(tokens, lengths_to_offsets(lengths)[1:], END)
    for row in reversed(range(order - 1)):
        ngrams[row] = np.roll(ngrams[row + 1], 1)
        ngrams[row, (ngrams[row] == END) | (ngrams[row + 1] == START)] = START
    return ngrams, lengths + 1


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a well-distributed, non-negative hash for each column."""
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for row in ngrams.astype(np.uint64, copy=False):
        hashes += row
        hashes += _HASH_MULTIPLIER
        for _ in range(2):
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
    return (hashes >> np.uint64(1)).view(np.int64)


def factorize_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of `ngrams`, and each input column's index into them."""
    inverse, unique_keys = pd.factorize(hash_ngrams(ngrams))
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return ngrams.take(unique_indices, axis=1), inverse


def _encode_words(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    codes = (
        np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))
        | _HASHED_FLAG
    )
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    tokens = lexicon.shortened(codes)[words.indices.to_numpy()[is_word]]
    return tokens, row_sums(is_word, word_lists.offsets.to_numpy())

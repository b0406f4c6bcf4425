"""Pre-tokenize batches of text, deduplicating so that each distinct pre-token is processed once."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from filmstrata.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    iter_slices,
    concat_row_parts,
    row_sums,
    batch_ranges,
)

# Standard split pattern for byte-level vocabularies: contractions, words, numbers, other symbols
# and whitespace.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Token ids are stored as little-endian unsigned 32-bit integers, concatenated in a binary column.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 18 << 20
_WORDS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class PreTokens:
    """Two-level dictionary encoding: texts as word indices, and words as pre-token indices."""

    distinct: pa.Array
    of_words: np.ndarray
    word_bounds: np.ndarray
    words: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, split: Callable[[str], list[str]], by_word: bool = True
    ) -> "PreTokens":
        """Pre-tokenize `texts`. `by_word` requires `split` to always split at word boundaries."""
        content, text_offsets = to_bytes_and_offsets(texts)
        boundaries = (
            _find_word_boundaries(content, text_offsets) if by_word else text_offsets
        )
        words = to_binary_array(content, boundaries).dictionary_encode()
        pre_tokens, counts = _pre_tokenize_words(
            words.dictionary.cast(pa.large_string()), split
        )
        encoded = pre_tokens.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(counts),
            words.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each text, given one value per distinct pre-token."""
        per_word = row_sums(values[self.of_words], self.word_bounds)
        return row_sums(per_word[self.words], self.text_bounds)

    def joined(self, parts: pa.Array) -> pa.Array:
        """Concatenate `parts` for each text, given one binary value per distinct pre-token."""
        per_word = concat_row_parts(parts, self.of_words, self.word_bounds)
        return concat_row_parts(per_word, self.words, self.text_bounds)


def map_in_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `func` to a non-null string or binary column in slices of bounded size."""

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, _SLICE_BYTES))

    return map_slices(column)


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries, and of spaces and newlines known not to follow whitespace.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting
    with E1 to E3. Skipping a boundary is safe, as it only produces a longer word.
    """
    is_boundary = np.append((content == ord(" ")) | (content == ord("\n")), True)
    is_boundary[1:] &= content > ord(" ")
    is_boundary[2:] &= content[:-1] != 0xC2
    is_boundary[3:] &= (content[:-2] < 0xE1) | (content[:-2] > 0xE3)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _pre_tokenize_words(
    words: pa.Array, split: Callable[[str], list[str]]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pre-tokens, and the pre-token count of each word."""
    parts = [pa.array([], pa.large_string())]
    counts = []
    for start, end in batch_ranges(np.ones(len(words), np.int8), _WORDS_PER_BATCH):
        pre_tokens = []
        for word_pre_tokens in map(
            split, words[start:end].to_numpy(zero_copy_only=False)
        ):
            pre_tokens += word_pre_tokens
            counts.append(len(word_pre_tokens))
        parts.append(pa.array(pre_tokens, pa.large_string()))
    return pa.concat_arrays(parts).cast(pa.large_binary()), np.array(counts, np.int64)

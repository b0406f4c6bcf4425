"""Compact document fingerprints for estimating the Jaccard similarity of two texts.

One-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017),
keeping only the low bits of each value (Li and Koenig, 2010). Both functions are native column
expressions, so they need no shuffle and no Python on the executors.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_remove,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from filmstrata.functions.columns import to_column
from filmstrata.llm.documents import let, empty_if_null

_WORD_BITS = 64
# After this many missed probes, few bins are non-empty, so it is faster to scan those directly.
_QUICK_PROBES = 6


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Fingerprints of `bins` values of `bits` bits each, over shingles of `shingle_words` words."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 4

    def __post_init__(self):
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be a power of two up to 32")
        if self.bins.bit_count() != 1 or self.bins * self.bits < _WORD_BITS:
            raise ValueError("bins must be a power of two that fills at least 64 bits")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of `text` as an array of 64-bit words.

        Case and whitespace are normalized. A text shorter than a shingle is treated as a single
        shingle. Null, empty and blank texts have the same fingerprint.
        """
        words = array_remove(split(lower(empty_if_null(text)), r"\s+"), "")
        sorted_hashes = sort_array(let(words, self._shingle_hashes))
        minima = let(sorted_hashes, self._first_of_each_bin)
        return let(
            minima, lambda mins: let(self._by_bin(mins), partial(self._packed, mins))
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.

        The estimate is corrected for random collisions in the low bits. Returns null if either
        fingerprint is null.
        """
        low_bit_mask = sum(1 << start for start in range(0, _WORD_BITS, self.bits))

        def count_differing_bins(diff_bits: Column) -> Column:
            if self.bits == 1:
                return bit_count(diff_bits)
            shifted = (
                shiftrightunsigned(diff_bits, shift) for shift in range(self.bits)
            )
            return bit_count(_bitwise_or_all(shifted).bitwiseAND(low_bit_mask))

        xor_words = zip_with(
            to_column(left), to_column(right), lambda x, y: x.bitwiseXOR(y)
        )
        num_differing = aggregate(
            xor_words, lit(0), lambda acc, word: acc + count_differing_bins(word)
        )
        expected_if_disjoint = self.bins * (1 - 2.0**-self.bits)
        return let(
            1 - num_differing / expected_if_disjoint,
            lambda estimate: when(estimate < 0, 0.0).otherwise(estimate),
        )

    def _shingle_hashes(self, words: Column) -> Column:
        """Compute a 63-bit hash per shingle. The high bits determine its bin."""

        def hash_shingle(start: Column) -> Column:
            shingle = (
                get(words, start + offset) for offset in range(self.shingle_words)
            )
            return shiftrightunsigned(xxhash64(*shingle), 1)

        last_start = greatest(size(words) - self.shingle_words, lit(0))
        return transform(sequence(lit(0), last_start), hash_shingle)

    def _bin_of(self, value: Column) -> Column:
        """Return a hash's bin index, or -1 for null (from reading before an array's start)."""
        bin_index = shiftright(value, _WORD_BITS - self.bins.bit_length())
        return coalesce(bin_index.cast("int"), lit(-1))

    def _first_of_each_bin(self, ascending: Column) -> Column:
        return F.filter(
            ascending,
            lambda value, index: self._bin_of(value)
            != self._bin_of(get(ascending, index - 1)),
        )

    def _by_bin(self, minima: Column) -> Column:
        """Return the minima as an array indexed by bin, with null for empty bins."""

        def pad_with_nulls(value: Column, index: Column) -> Column:
            gap = self._bin_of(value) - self._bin_of(get(minima, index - 1)) - 1
            return concat(array_repeat(lit(None).cast("bigint"), gap), array(value))

        return flatten(transform(minima, pad_with_nulls))

    def _borrowed(
        self, minima: Column, bin_values: Column, empty_bin: Column
    ) -> Column:
        """Densify `empty_bin` with the value of the first non-empty bin in its probe sequence.

        The sequence depends only on the bin and the attempt, so it is the same for all texts, and
        its odd stride guarantees it visits every bin. The value is rehashed with the bin index so
        that one random low-bit collision does not repeat in every bin that reuses the value.
        """
        bin_mask = self.bins - 1

        def probe_bins(seed: Column) -> Column:
            stride = shiftright(seed, 16).bitwiseOR(1).bitwiseAND(bin_mask)
            targets = (seed + attempt * stride for attempt in range(_QUICK_PROBES))

            def scan_non_empty_bins(inverse_stride: Column) -> Column:
                def with_attempt(value: Column) -> Column:
                    attempt = (
                        (self._bin_of(value) - seed) * inverse_stride
                    ).bitwiseAND(bin_mask)
                    return array(attempt, value)

                return array_min(transform(minima, with_attempt))[1]

            probes = (
                get(bin_values, target.bitwiseAND(bin_mask).cast("int"))
                for target in targets
            )
            return coalesce(*probes, let(self._inverse(stride), scan_non_empty_bins))

        return xxhash64(let(F.hash(empty_bin).cast("bigint"), probe_bins), empty_bin)

    def _inverse(self, odd: Column) -> Column:
        """Compute the inverse of `odd` modulo `bins`. Each Newton step doubles the correct bits."""
        steps = _index_sequence((self.bins.bit_length() // 3).bit_length())
        return aggregate(
            steps, odd, lambda x, _: (x * (2 - odd * x)).bitwiseAND(self.bins - 1)
        )

    def _packed(self, minima: Column, bin_values: Column) -> Column:
        """Pack the low bits of each bin's value into 64-bit words, densifying empty bins."""
        bins_per_word = _WORD_BITS // self.bits

        def append_bin(word: Column, bin_index: Column) -> Column:
            value = coalesce(
                get(bin_values, bin_index),
                self._borrowed(minima, bin_values, bin_index),
            )
            return shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        def pack_word(index: Column) -> Column:
            bin_indices = sequence(
                index * bins_per_word, (index + 1) * bins_per_word - 1
            )
            return aggregate(bin_indices, lit(0).cast("bigint"), append_bin)

        return transform(_index_sequence(self.bins // bins_per_word), pack_word)


def _index_sequence(limit: int) -> Column:
    return sequence(lit(0), lit(limit - 1))


def _bitwise_or_all(words: Iterable[Column]) -> Column:
    return reduce(lambda acc, word: acc.bitwiseOR(word), words)

"""Apply byte-pair encoding (BPE) merges using a segment tree.

Each byte position in a piece is a leaf holding `rank * width + position` for the pair that starts
there, so the root identifies the leftmost pair with the lowest rank. A merge updates three leaves:
those of the pair's left and right symbols and that of the preceding active symbol. Merging a piece
of n bytes takes O(n log n) steps in the worst case.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd

from filmstrata.llm.ragged import row_sums

_NO_SYMBOL = -1
_SYMBOL_BITS = 32
# Trees of equal width are vectorized with NumPy when there are enough to justify the overhead.
_MIN_VECTORIZED_BATCH = 16
_LEAVES_PER_BATCH = 1 << 16


class MergeTable:
    """BPE merge rules, mapping each symbol pair to its rank and merged symbol."""

    def __init__(self, merges: Iterable[tuple[int, int, int, int]]):
        """Build the table from (left symbol, right symbol, rank, merged symbol) tuples."""
        left, right, ranks, merged = np.fromiter(merges, (np.int64, 4)).T
        self._never = int(ranks.max(initial=0)) + 1
        self._pairs = pd.Index(_encode_pair(left, right))
        self._ranks = np.append(ranks, self._never)
        self._merged = np.zeros(self._never, np.int64)
        self._merged[ranks] = merged
        self._rank_by_pair: dict[int, int] = {}

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each piece until no rule applies, and return the symbols and their new offsets."""
        symbols = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        # Every tree has a sentinel leaf so that its symbols can form a circular linked list.
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            pieces = np.flatnonzero(depths == depth)
            leaves = np.arange(1 << depth)
            batch_size = max(1, _LEAVES_PER_BATCH >> depth)
            for batch in np.split(pieces, range(batch_size, len(pieces), batch_size)):
                has_symbol = leaves < lengths[batch, None]
                indices = (offsets[batch, None] + leaves)[has_symbol]
                rows = np.full(has_symbol.shape, _NO_SYMBOL, np.int64)
                rows[has_symbol] = symbols[indices]
                symbols[indices] = self._merge_rows(rows)[has_symbol]
        is_active = symbols != _NO_SYMBOL
        return symbols[is_active], np.concatenate(
            [[0], np.cumsum(row_sums(is_active, offsets))]
        )

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        trees = self._trees(rows)
        if len(rows) >= _MIN_VECTORIZED_BATCH:
            return self._merge_in_lockstep(rows, trees)
        return np.array(list(map(self._merge_alone, rows.tolist(), trees.tolist())))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[
            self._pairs.get_indexer(_encode_pair(left, right).ravel())
        ].reshape(left.shape)

    def _trees(self, rows: np.ndarray) -> np.ndarray:
        """Build one segment tree per row, rooted at index 1 with children of i at 2i and 2i + 1."""
        size = rows.shape[1]
        trees = np.zeros((len(rows), 2 * size), np.int64)
        trees[:, size:] = self._rank(
            rows, np.roll(rows, -1, axis=1)
        ) * size + np.arange(size)
        while size > 1:
            level = trees[:, size : 2 * size]
            trees[:, size // 2 : size] = np.minimum(level[:, ::2], level[:, 1::2])
            size //= 2
        return trees

    def _merge_alone(self, symbols: list[int], tree: list[int]) -> list[int]:
        if not self._rank_by_pair:
            self._rank_by_pair = dict(zip(self._pairs.tolist(), self._ranks.tolist()))
        width = len(symbols)
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]
        while tree[1] < self._never * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged.item(rank), _NO_SYMBOL
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for leaf in (prev_pos[left], right, left):
                pair = _encode_pair(symbols[leaf], symbols[next_pos[leaf]])
                node = width + leaf
                min_key = self._rank_by_pair.get(pair, self._never) * width + leaf
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])
        return symbols

    def _merge_in_lockstep(self, rows: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Apply one merge per iteration to every unfinished row (vectorized `_merge_alone`)."""
        n_rows, width = rows.shape
        symbols, tree = rows.ravel(), trees.ravel()
        indices = np.arange(rows.size).reshape(rows.shape)
        next_pos = np.roll(indices, -1, axis=1).ravel()
        prev_pos = np.roll(indices, 1, axis=1).ravel()
        starts = np.arange(n_rows) * width
        while len(starts := starts[tree[2 * starts + 1] < self._never * width]):
            rank, position = np.divmod(tree[2 * starts + 1], width)
            left = starts + position
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[rank], _NO_SYMBOL
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.stack([prev_pos[left], left, right])
            ranks = np.full(changed.shape, self._never)
            ranks[:2] = self._rank(symbols[changed[:2]], symbols[next_pos[changed[:2]]])
            nodes = changed + starts + width
            tree[nodes] = ranks * width + changed - starts
            for _ in range(width.bit_length() - 1):
                min_keys = np.minimum(tree[nodes], tree[nodes ^ 1])
                nodes = (nodes >> 1) + starts
                tree[nodes] = min_keys
        return symbols.reshape(rows.shape)


def _encode_pair(left, right):
    """Pack two symbols into one integer, which is negative if either is missing."""
    return left << _SYMBOL_BITS | right

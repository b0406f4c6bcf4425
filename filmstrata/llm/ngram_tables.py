"""Sharded lookup table for a single n-gram order, and the routing of lookups to shards.

N-grams are sharded by history and co-located with that history's backoff weight. Skew is handled
in two ways: the successors of a *high-fanout* history are split across several shards, and a *hot*
n-gram is replicated to all shards so that any of them can serve it. Either must fill half a shard
to qualify, so there are at most two of each per shard.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from filmstrata.llm.ngrams import hash_ngrams
from filmstrata.llm.parcels import ArrayBatch, map_array_batches

# Columns of a stored shard: each history with its backoff weight and successor count, followed by
# the successors with their counts and discounted probabilities.
TABLE_FIELDS = (
    "shard",
    "histories",
    "backoffs",
    "successors",
    "words",
    "counts",
    "probabilities",
)


def by_key(keys: Iterable[int] = (), values: Iterable[float] = ()) -> pd.Series:
    """Build a lookup Series indexed by n-gram or history hash."""
    return pd.Series(np.asarray(values, float), pd.Index(np.asarray(keys, np.int64)))


@dataclass(frozen=True)
class Entries:
    """An in-memory subset of an n-gram table."""

    counts: pd.Series = field(default_factory=by_key)
    probabilities: pd.Series = field(default_factory=by_key)
    backoffs: pd.Series = field(default_factory=by_key)

    @classmethod
    def of(cls, shard: ArrayBatch) -> "Entries":
        histories = np.repeat(shard["histories"], shard["successors"], axis=1)
        keys = hash_ngrams(np.vstack([histories, shard["words"]]))
        return cls(
            by_key(keys, shard["counts"]),
            by_key(keys, shard["probabilities"]),
            by_key(hash_ngrams(shard["histories"]), shard["backoffs"]),
        )

    def including(self, overrides: "Entries") -> "Entries":
        pairs = zip(vars(self).values(), vars(overrides).values())
        return Entries(*(_apply_overrides(base, override) for base, override in pairs))

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        return _lookup_or_default(self.counts, hash_ngrams(ngrams), 0)

    def probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the discounted probability of each n-gram, or 0 if unseen."""
        return _lookup_or_default(self.probabilities, hash_ngrams(ngrams), 0)

    def backoff(self, histories: np.ndarray) -> np.ndarray:
        """Return the backoff weight of each history, or 1 if unseen."""
        return _lookup_or_default(self.backoffs, hash_ngrams(histories), 1)


@dataclass(frozen=True)
class Routing:
    """Routing metadata: the shard count per high-fanout history, and the replicated entries."""

    shards: int
    spreads: pd.Series = field(default_factory=by_key)
    shared: Entries = field(default_factory=Entries)

    def home(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard that stores each n-gram."""
        return self._home(ngrams, hash_ngrams(ngrams))

    def server(self, ngrams: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the shard to query for each n-gram: its home shard, or a salted one if hot."""
        keys = hash_ngrams(ngrams)
        is_hot = self.shared.counts.index.get_indexer(keys) >= 0
        return np.where(is_hot, salts % self.shards, self._home(ngrams, keys))

    def _home(self, ngrams: np.ndarray, keys: np.ndarray) -> np.ndarray:
        history_keys = hash_ngrams(ngrams[:-1])
        shard_counts = _lookup_or_default(self.spreads, history_keys, 1).astype(
            np.int64
        )
        return (history_keys - keys % shard_counts) % self.shards


@dataclass(frozen=True)
class NgramTable:
    """N-grams of a single order, stored as one `TABLE_FIELDS` row per shard, plus their routing."""

    order: int
    rows: DataFrame | None
    routing: Routing

    def serve(
        self,
        requests: DataFrame,
        handler: Callable[[Entries, Iterator[ArrayBatch]], Iterable[ArrayBatch]],
        *output_columns: str,
    ) -> DataFrame:
        """Co-partition requests with shards. Each task loads one shard and streams its requests."""
        shared = self.routing.shared

        def serve_partition(batches: Iterator[ArrayBatch]) -> Iterable[ArrayBatch]:
            first = next(batches, None)
            if first is None:
                return ()
            if "histories" in first:
                return handler(Entries.of(first).including(shared), batches)
            return handler(shared, chain([first], batches))

        combined = requests.withColumn("is_request", lit(True))
        if self.rows is not None:
            shard_rows = self.rows.withColumn("is_request", lit(False))
            combined = combined.unionByName(shard_rows, allowMissingColumns=True)
        partitioned = combined.repartitionById(self.routing.shards, "shard")
        return map_array_batches(
            partitioned.sortWithinPartitions("is_request"),
            serve_partition,
            *output_columns,
        )


def _lookup_or_default(
    values: pd.Series, keys: np.ndarray, default: float
) -> np.ndarray:
    return values.reindex(keys, fill_value=default).to_numpy(copy=True)


def _apply_overrides(base: pd.Series, overrides: pd.Series) -> pd.Series:
    unchanged = base[~base.index.isin(overrides.index)]
    return by_key(
        np.append(unchanged.index, overrides.index), np.append(unchanged, overrides)
    )

"""Train a Katz backoff language model (Katz, 1987) on every n-gram of a corpus.

An observed n-gram gets its Good-Turing discounted relative frequency. The discounted mass is
redistributed to the unseen successors of its history, in proportion to the next lower order:

    P(w | h) = d(c) * c / total(h)         if h w was seen c times
             = backoff(h) * P(w | h[1:])   otherwise

    backoff(h) = freed(h) / total(h) / (1 - sum of P(w | h[1:]) over the seen w)

The probabilities for each history therefore sum to exactly 1. Unigrams back off to a single
unknown token, which represents all out-of-vocabulary words.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from filmstrata.llm.documents import empty_if_null
from filmstrata.llm.ngram_tables import (
    TABLE_FIELDS,
    Entries,
    NgramTable,
    Routing,
    by_key,
)
from filmstrata.llm.ngrams import (
    START,
    Lexicon,
    factorize_ngrams,
    hash_ngrams,
    extract_ngrams,
)
from filmstrata.llm.parcels import (
    ArrayBatch,
    group_by_shard,
    coalesce_batches,
    make_array_batches,
    map_array_batches,
    array_batches_to_rows,
)
from filmstrata.llm.ragged import iter_slices
from filmstrata.llm.scratch import lean_writes
from filmstrata.sources.files import FileSystemClient
from filmstrata.sources.parquet import write_new
from filmstrata.workspace import get_checkpoint_dir, materialize_to_parquet

# Bytes of text a task converts to n-grams at a time, and bytes of corpus per shard.
BLOCK_BYTES = 5 << 20
SHARD_BYTES = 12 << 20

_MAX_LEXICON_WORDS = 1 << 20
_COUNT_FIELDS = ("grams", "counts", "lower")


@dataclass(frozen=True)
class KatzModel:
    """One n-gram table per order, unigrams first, with total and distinct training token counts."""

    tables: list[NgramTable]
    lexicon: Lexicon
    n_tokens: int
    n_distinct: int


def train_katz(
    docs: DataFrame,
    *,
    order: int = 2,
    highest_discounted: int = 5,
    shards: int | None = None,
) -> KatzModel:
    """Train a model on the full text of every row, including duplicates, without pruning n-grams.

    Null or empty text contributes only an end token. With no input rows, the model contains only
    the unknown token. `shards` defaults to an estimate based on corpus size; it affects
    partitioning but not the result.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(empty_if_null().alias("text"))
    # Order 0 is the empty n-gram. It is shared by all shards and assigns no mass to observed words.
    empty_ngram = by_key(_start_history_key(0), [0])
    lower_table = NgramTable(
        0,
        None,
        Routing(shards or _estimate_shard_count(texts), shared=Entries(empty_ngram)),
    )
    tables = []
    lexicon = Lexicon()
    checkpoint_dir = get_checkpoint_dir(spark)
    for _ in range(order):
        with lean_writes(spark), FileSystemClient(spark, checkpoint_dir).staging_folder(
            checkpoint_dir
        ) as staging:
            counts_df = write_new(
                _count_ngrams(texts, lower_table, lexicon), f"{staging}/counted"
            )
            count_histogram = _counts_of_counts(counts_df)
            if not tables:
                n_tokens = sum(
                    count * num_ngrams for count, num_ngrams in count_histogram.items()
                )
                n_distinct = sum(count_histogram.values())
                lexicon = _build_lexicon(counts_df, count_histogram)
                counts_df = map_array_batches(
                    counts_df, partial(_recode_shards, lexicon), *_COUNT_FIELDS
                )
            lower_table = _table(
                counts_df,
                lower_table,
                compute_discounts(count_histogram, highest_discounted),
                n_tokens,
            )
        tables.append(lower_table)
    return KatzModel(tables, lexicon, n_tokens, n_distinct)


def compute_discounts(count_histogram: Mapping[int, int], max_count: int) -> np.ndarray:
    """Compute Katz discount ratios, indexed by count, from the number of n-grams with each count.

    The ratio is 1 (no discount) for counts above `max_count`, and wherever the histogram is too
    irregular to give a ratio between 0 and 1.
    """
    discounts = np.ones(max_count + 2)
    mass = np.array(
        [count * count_histogram.get(count, 0) for count in range(max_count + 2)], float
    )
    if mass[-1] < mass[1]:
        cutoff_ratio = mass[-1] / mass[1]
        for count in np.flatnonzero(mass[:-1]):
            discount = (mass[count + 1] / mass[count] - cutoff_ratio) / (
                1 - cutoff_ratio
            )
            discounts[count] = discount if 0 < discount < 1 else 1
    return discounts


def _estimate_shard_count(texts: DataFrame) -> int:
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    return max(
        texts.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // SHARD_BYTES),
    )


def _start_history_key(length: int) -> np.ndarray:
    return hash_ngrams(np.full((length, 1), START))


def _count_ngrams(
    texts: DataFrame, lower_table: NgramTable, lexicon: Lexicon
) -> DataFrame:
    """Return each distinct n-gram of the next order with its count and lower-order probability.

    Counts are pre-aggregated per block, then summed in the shard of `lower_table` that holds that
    probability.
    """
    order = lower_table.order + 1
    routing = lower_table.routing

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[ArrayBatch]:
        for batch in batches:
            for block in iter_slices(batch["text"], BLOCK_BYTES):
                ngrams, group_ids = factorize_ngrams(
                    extract_ngrams(block, order, lexicon)[0]
                )
                counts = np.bincount(group_ids)
                for shard, indices in group_by_shard(
                    routing.server(ngrams[1:], hash_ngrams(ngrams))
                ):
                    yield {
                        "shard": shard,
                        "grams": ngrams.take(indices, 1),
                        "counts": counts[indices],
                    }

    def merge_counts(
        entries: Entries, batches: Iterator[ArrayBatch]
    ) -> Iterator[ArrayBatch]:
        for batch in coalesce_batches(batches, "grams"):
            ngrams, group_ids = factorize_ngrams(batch.pop("grams"))
            counts = np.bincount(group_ids, batch["counts"]).astype(np.int64)
            sort_order = np.argsort(ngrams[-1])
            ngrams = ngrams.take(sort_order, 1)
            yield dict(
                zip(
                    _COUNT_FIELDS,
                    (ngrams, counts[sort_order], entries.probability(ngrams[1:])),
                )
            )

    partial_counts = make_array_batches(
        texts, count_per_block, "shard", "grams", "counts"
    )
    return lower_table.serve(partial_counts, merge_counts, *_COUNT_FIELDS)


def _counts_of_counts(counts_df: DataFrame) -> dict[int, int]:
    """Return the number of n-grams per count. N tokens give fewer than sqrt(2N) distinct counts."""
    shard_histograms = array_batches_to_rows(
        counts_df.select("counts"),
        lambda shard: dict(zip(("count", "grams"), np.unique_counts(shard["counts"]))),
        "count bigint, grams bigint",
    )
    return dict(shard_histograms.groupBy("count").sum("grams").collect())


def _build_lexicon(
    unigram_counts: DataFrame, count_histogram: Mapping[int, int]
) -> Lexicon:
    """Build a lexicon of the most frequent words, capped at `_MAX_LEXICON_WORDS`."""
    cumulative_words = (
        pd.Series(count_histogram, dtype=int).sort_index(ascending=False).cumsum()
    )
    count_cutoff = max(
        cumulative_words.index[cumulative_words > _MAX_LEXICON_WORDS], default=0
    )

    def select_frequent_words(shard: ArrayBatch) -> dict[str, np.ndarray]:
        is_frequent = shard["counts"] > count_cutoff
        return {
            "code": shard["grams"][0, is_frequent].view(np.int64),
            "count": shard["counts"][is_frequent],
        }

    frequent_words = array_batches_to_rows(
        unigram_counts.drop("lower"), select_frequent_words, "code bigint, count bigint"
    ).toArrow()
    sorted_words = frequent_words.sort_by(
        [("count", "descending"), ("code", "ascending")]
    )
    return Lexicon(sorted_words["code"].to_numpy().view(np.uint64))


def _recode_shards(
    lexicon: Lexicon, shards: Iterator[ArrayBatch]
) -> Iterator[ArrayBatch]:
    return ({**shard, "grams": lexicon.shortened(shard["grams"])} for shard in shards)


def _table(
    counts_df: DataFrame, lower_table: NgramTable, discounts: np.ndarray, n_tokens: int
) -> NgramTable:
    """Repartition n-gram counts by history and materialize probabilities and backoff weights."""
    shards = lower_table.routing.shards
    skew_threshold = max(n_tokens, 1) / (2 * shards)
    shards_per_history = np.ceil(
        lower_table.routing.shared.counts / skew_threshold
    ).clip(upper=shards)
    start_history_shards = by_key(_start_history_key(lower_table.order), [shards])
    routing = Routing(shards, start_history_shards.combine_first(shards_per_history))
    skewed_sums = _wide_history_sums(counts_df, routing.spreads.index, discounts)

    def route_to_shards(batches: Iterator[ArrayBatch]) -> Iterator[ArrayBatch]:
        for batch in batches:
            for shard, indices in group_by_shard(routing.home(batch["grams"])):
                yield {"shard": shard} | {
                    name: batch[name].take(indices, -1) for name in _COUNT_FIELDS
                }

    def estimate_probabilities(batches: Iterator[ArrayBatch]) -> Iterator[ArrayBatch]:
        for batch in coalesce_batches(batches, "grams"):
            shard = int(routing.home(batch["grams"][:, :1])[0])
            yield {"shard": shard} | _estimate_shard(batch, skewed_sums, discounts)

    partitioned_df = map_array_batches(
        counts_df, route_to_shards, "shard", *_COUNT_FIELDS
    ).repartitionById(shards, "shard")
    table_df = materialize_to_parquet(
        map_array_batches(partitioned_df, estimate_probabilities, *TABLE_FIELDS)
    )
    shared = replace(
        _select_frequent_entries(table_df, skew_threshold),
        backoffs=_compute_backoff_weights(skewed_sums)["backoff"],
    )
    return NgramTable(lower_table.order + 1, table_df, replace(routing, shared=shared))


def _history_sums(
    group_ids: np.ndarray,
    counts: np.ndarray,
    lower_probs: np.ndarray,
    discounts: np.ndarray,
) -> dict[str, np.ndarray]:
    freed_mass = counts * (1 - discounts.take(counts, mode="clip"))
    columns = {"total": counts, "freed": freed_mass, "covered": lower_probs}
    return {
        name: np.bincount(group_ids, values).astype(float)
        for name, values in columns.items()
    }


def _wide_history_sums(
    counts_df: DataFrame, skewed_keys: pd.Index, discounts: np.ndarray
) -> pd.DataFrame:
    """Aggregate the sums for skewed histories, whose successors are split across shards."""

    def compute_partial_sums(batch: ArrayBatch) -> dict[str, np.ndarray]:
        history_keys = hash_ngrams(batch["grams"][:-1])
        is_skewed = skewed_keys.get_indexer(history_keys) >= 0
        group_ids, keys = pd.factorize(history_keys[is_skewed])
        counts = batch["counts"][is_skewed]
        lower_probs = batch["lower"][is_skewed]
        return {"key": keys} | _history_sums(group_ids, counts, lower_probs, discounts)

    partial_sums = array_batches_to_rows(
        counts_df,
        compute_partial_sums,
        "key bigint, total double, freed double, covered double",
    )
    sums = partial_sums.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
    )
    return sums.toArrow().to_pandas().set_index("key")


def _compute_backoff_weights(sums: pd.DataFrame) -> pd.DataFrame:
    """Compute `total` and `backoff` per history, reserving one extra count if no mass was freed."""
    pseudo_count = (sums["freed"] == 0).astype(float)
    total = sums["total"] + pseudo_count
    backoff = (sums["freed"] + pseudo_count) / total / (1 - sums["covered"])
    return pd.DataFrame({"total": total, "backoff": backoff})


def _estimate_shard(
    batch: ArrayBatch, skewed_sums: pd.DataFrame, discounts: np.ndarray
) -> ArrayBatch:
    """Estimate one shard's probabilities and backoff weights from all of its n-gram counts."""
    words = batch["grams"][-1]
    counts = batch["counts"]
    histories, group_ids = factorize_ngrams(batch["grams"][:-1])
    sums = pd.DataFrame(
        _history_sums(group_ids, counts, batch["lower"], discounts),
        hash_ngrams(histories),
    )
    sums.update(skewed_sums.reindex(sums.index))
    weights = _compute_backoff_weights(sums)
    probabilities = (
        counts
        * discounts.take(counts, mode="clip")
        / weights["total"].to_numpy()[group_ids]
    )
    sort_order = np.lexsort((words, group_ids))
    return {
        "histories": histories,
        "backoffs": weights["backoff"].to_numpy(),
        "successors": np.bincount(group_ids),
        "words": words[sort_order],
        "counts": counts[sort_order],
        "probabilities": probabilities[sort_order],
    }


def _select_frequent_entries(table_df: DataFrame, min_count: float) -> Entries:
    def filter_shard(shard: ArrayBatch) -> dict[str, np.ndarray]:
        indices = np.flatnonzero(shard["counts"] >= min_count)
        history_indices = np.searchsorted(
            np.cumsum(shard["successors"]), indices, side="right"
        )
        ngrams = np.vstack(
            [shard["histories"][:, history_indices], shard["words"][indices]]
        )
        values = {name: shard[name][indices] for name in ("counts", "probabilities")}
        return {"key": hash_ngrams(ngrams)} | values

    frequent_entries = array_batches_to_rows(
        table_df, filter_shard, "key bigint, counts bigint, probabilities double"
    ).toArrow()
    keys, counts, probabilities = frequent_entries.columns
    return Entries(by_key(keys, counts), by_key(keys, probabilities))

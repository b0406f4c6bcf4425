"""Pack documents into training sequences with minimal padding.

Chunks of equal length are interchangeable, so the packing plan for the whole corpus is computed
from a length histogram, which has at most one entry per possible length regardless of the number
of chunks. Each chunk is then assigned a position by its rank among chunks of the same length.
"""

import struct
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from filmstrata.llm.bpe import encode, count_token_ids
from filmstrata.llm.documents import let, get_shuffle_partitions
from filmstrata.llm.floods import find_skewed_hashes, row_position_hash
from filmstrata.llm.pre_tokens import TOKEN_ID_DTYPE
from filmstrata.llm.scratch import store
from filmstrata.llm.vocabulary import Vocabulary
from filmstrata.operators.bounded import collect_at_most

SEQUENCE_TOKENS = 2048

# One row per run of equal-length chunks assigned to consecutive sequences, `times` per sequence.
_PLACEMENT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "length",
        "first_rank",
        "end_rank",
        "times",
        "first_sequence",
        "first_offset",
    )
)


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and chunk documents, returning `doc_id`, `piece`, `start`, `length`, `token_ids`.

    `end_id` is appended to every document, so a null or empty text has length 1. Only documents
    longer than `capacity` are split: the first chunk holds the remainder and the others are full.
    Rows with a duplicate or null id are chunked like any other. Extra columns are dropped.
    """
    ids = concat(encode("text", vocabulary), lit(struct.pack("<I", end_id)))
    encoded = docs.select("doc_id", ids.alias("ids")).withColumn(
        "total", count_token_ids("ids")
    )

    def slice_chunk(end: Column, token_ids: Column) -> Column:
        start = greatest(end - capacity, lit(0))
        first_byte = start * TOKEN_ID_DTYPE.itemsize + 1
        n_bytes = (end - start) * TOKEN_ID_DTYPE.itemsize
        content = token_ids.substr(first_byte.cast("int"), n_bytes.cast("int"))
        return F.struct(
            start.alias("start"), (end - start).alias("length"), content.alias("ids")
        )

    ends = sequence((col("total") - 1) % capacity + 1, col("total"), lit(capacity))
    chunks = let(
        col("ids"), lambda ids: transform(ends, lambda end: slice_chunk(end, ids))
    )
    exploded_chunks = posexplode(chunks).alias("piece", "cut")
    return encoded.select("doc_id", exploded_chunks).select(
        "doc_id", "piece", "cut.start", "cut.length", col("cut.ids").alias("token_ids")
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` within that sequence.

    `chunks` requires `doc_id`, `piece` and a `length` between 1 and `capacity`; any other length
    raises an error. Other columns are preserved, but existing `sequence_id` and `offset` columns
    are replaced. Duplicate rows are placed separately, and empty input returns an empty result.
    """
    row_struct = F.struct("*").alias("row")
    materialized = store(
        chunks.drop("sequence_id", "offset").select("length", row_struct)
    )
    histogram = dict(
        collect_at_most(materialized.groupBy("length").count(), capacity, "lengths")
    )
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every length must be between 1 and {capacity}")
    plan = pa.Table.from_pylist(
        list(_plan_placements(histogram, capacity)), _PLACEMENT_SCHEMA
    )
    placements = broadcast(chunks.sparkSession.createDataFrame(plan))
    rank = col("rank")
    return (
        _rank_within_length(_with_salt(materialized))
        .join(placements, "length")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .select(
            "row.*",
            expr("first_sequence + (rank - first_rank) div times").alias("sequence_id"),
            expr("first_offset + (rank - first_rank) % times * length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = sort_array(collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def minimum_slack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (length combination, bin count) pairs using minimum bin slack (Gupta and Ho, 1999).

    The fullest combination remains optimal until its chunks run out, so all bins with that
    combination are emitted in one step.
    """
    available = dict(sorted(histogram.items()))
    while available:
        combination = find_fullest_combination(available, capacity)
        n_bins = min(
            available[length] // per_bin for length, per_bin in combination.items()
        )
        for length, per_bin in combination.items():
            available[length] -= per_bin * n_bins
            if not available[length]:
                del available[length]
        yield combination, n_bins


def find_fullest_combination(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the combination of chunk lengths with the largest sum not exceeding `capacity`.

    `available` maps length to count and must be in ascending length order. Subset sums are tracked
    in a bitset, where bit t is set if some of the chunks seen so far sum to t. Ties favour longer
    chunks, which leaves the short ones to fill gaps.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, steps = 1, []
    for length, count in available.items():
        steps.append((length, count, reachable))
        while count and (new_sums := reachable << length & capacity_mask & ~reachable):
            reachable, count = reachable | new_sums, count - 1
    total = reachable.bit_length() - 1
    combination = Counter()
    for length, count, prev_reachable in reversed(steps):
        if length <= total:
            per_bin = min(count, total // length)
            while not prev_reachable >> (total - per_bin * length) & 1:
                per_bin -= 1
            if per_bin:
                combination[length] = per_bin
                total -= per_bin * length
    return combination


def _plan_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    next_rank, sequence_id = Counter(), 0
    for combination, n_bins in minimum_slack_bins(histogram, capacity):
        offset = 0
        for length, per_bin in combination.items():
            start = next_rank[length]
            end = next_rank[length] + per_bin * n_bins
            yield dict(
                zip(
                    _PLACEMENT_SCHEMA.names,
                    (length, start, end, per_bin, sequence_id, offset),
                )
            )
            next_rank[length] = end
            offset += per_bin * length
        sequence_id += n_bins


def _with_salt(chunks: DataFrame) -> DataFrame:
    """Add a row position hash, `place`, and a salt, `share`, from the key or, if hot, `place`."""
    key_hash = xxhash64("row.doc_id", "row.piece")
    position_hash = row_position_hash()
    if skewed_hashes := find_skewed_hashes(chunks, key_hash):
        key_hash = when(key_hash.isin(skewed_hashes), position_hash).otherwise(key_hash)
    salt = pmod(key_hash, lit(get_shuffle_partitions(chunks)))
    return chunks.withColumns({"place": position_hash, "share": salt})


def _rank_within_length(salted: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length, numbering each salt bucket separately."""
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    bucket_offsets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", (running_count - col("count")).alias("earlier"))
    )
    # `place` breaks ties between chunks with the same id, keeping ranks stable across task retries.
    window = Window.partitionBy("length", "share").orderBy(
        "row.doc_id", "row.piece", "place"
    )
    return salted.join(bucket_offsets, ["length", "share"]).withColumn(
        "rank", col("earlier") + row_number().over(window) - 1
    )

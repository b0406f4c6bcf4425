"""Deduplicate lines shared by many documents, such as menus, notices and licences.

Only line hashes are sorted. The result is a compressed bitmap of lines to keep per document, which
is then applied to the text. The implementation uses only built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    expr,
    first,
    flatten,
    get,
    lag,
    length,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from filmstrata.llm.documents import (
    WHITE_SPACE,
    ascii_lower,
    doc_id_or_min,
    let,
    empty_if_null,
    row_key,
    get_shuffle_partitions,
    temp_column_name,
)
from filmstrata.llm.floods import skew_aware_join, row_position_hash
from filmstrata.workspace import materialize_to_parquet

_HASH_COLUMNS = ["hash_high", "hash_low"]
_WORD_BITS = 64
_KEEP_ALL = -1
# The minimum support accepted by Spark's frequent-items sketch.
_MIN_SUPPORT = 1e-4


def drop_repeated_lines(
    docs: DataFrame, *, with_counts: bool = False, **options
) -> DataFrame:
    """Remove duplicate lines. `options` go to `build_keep_bitmaps`; see also `apply_bitmaps`."""
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, **options), with_counts=with_counts
    )


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_length: int = 20,
    min_documents: int = 3,
    highest_id_first: bool = True,
) -> DataFrame:
    """Return `row_key` and `keep`, a bitmap of retained lines, per document with lines to drop.

    Text is split on line feeds; null or empty text is one empty line. Lines are compared after
    trimming ASCII whitespace and lowercasing A to Z. A line of at least `min_length` characters
    that occurs in at least `min_documents` documents is kept only in the first of them, which
    retains all of its occurrences. Rows that share an id count as one document, and a null id is
    treated as the lowest.

    `keep` is word-aligned and run-length encoded: each entry holds `full_words`, a count of words
    whose 64 lines are all kept, followed by one `word` with a bit per line. All lines after the
    last entry are kept.
    """
    doc_order = bitwise_not(doc_id_or_min()) if highest_id_first else doc_id_or_min()
    occurrences = materialize_to_parquet(_hash_lines(docs, doc_order, min_length))
    duplicates = _with_first_occurrence(occurrences).filter(
        (col("n_documents") >= min_documents) & (col("turn") != col("first_turn"))
    )
    return _build_bitmaps_excluding(duplicates)


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, *, with_counts: bool = False
) -> DataFrame:
    """Filter `text` to the retained lines, preserving every row and column of `docs`.

    Null text stays null, and text with every line dropped becomes empty. `with_counts` adds
    `n_lines` (before filtering) and `n_dropped`, overwriting any columns with those names.
    """
    bitmap_col = temp_column_name(docs)
    packed_df = bitmaps.select(struct("row_key", "keep").alias(bitmap_col))
    joined_df = skew_aware_join(docs, packed_df, col(bitmap_col)["row_key"], "left")
    bitmap = col(bitmap_col)["keep"]
    lines = split(empty_if_null(), "\n")
    n_dropped = aggregate(
        bitmap, lit(0), lambda acc, entry: acc + bit_count(bitwise_not(entry["word"]))
    )
    updates = {
        "text": when(bitmap.isNull(), col("text")).otherwise(
            _join_kept_lines(lines, bitmap)
        )
    }
    if with_counts:
        updates["n_lines"] = size(lines).cast("bigint")
        updates["n_dropped"] = coalesce(n_dropped, lit(0)).cast("bigint")
    return joined_df.withColumns(updates).drop(bitmap_col)


def _hash_lines(docs: DataFrame, doc_order: Column, min_length: int) -> DataFrame:
    """Return the 128-bit hash, document and position of each line that meets `min_length`."""
    keyed_df = docs.select(
        row_key().alias("row_key"),
        doc_order.alias("turn"),
        empty_if_null().alias("text"),
    )
    lines = keyed_df.select(
        "row_key", "turn", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = btrim("line", lit(WHITE_SPACE))
    return (
        lines.filter(length(trimmed) >= min_length)
        .withColumn("line", ascii_lower(trimmed))
        .withColumns(
            {"hash_high": xxhash64("line"), "hash_low": xxhash64(lit(1), "line")}
        )
        .drop("line")
    )


def _with_first_occurrence(occurrences: DataFrame) -> DataFrame:
    """Add `first_turn` and `n_documents` per line in one pass over sorted hash ranges.

    Lines frequent enough to skew a range partition are salted. No salt bucket holds every
    occurrence, so both statistics are pre-aggregated for those lines and broadcast.
    """
    num_buckets = get_shuffle_partitions(occurrences)
    is_frequent = col("common_first").isNotNull()
    bucketed_df = occurrences.withColumn(
        "slice", pmod(row_position_hash(), lit(num_buckets))
    )
    salted_df = bucketed_df.join(
        broadcast(_find_frequent_lines(occurrences)), _HASH_COLUMNS, "left"
    ).withColumn("slice", when(is_frequent, col("slice")).otherwise(0))
    sorted_df = salted_df.repartitionByRange(
        *_HASH_COLUMNS, "slice"
    ).sortWithinPartitions(*_HASH_COLUMNS, "slice", "turn", "position")
    ordered_window = Window.partitionBy(*_HASH_COLUMNS, "slice").orderBy(
        "turn", "position"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_in_doc = ~lag("turn").over(ordered_window).eqNullSafe(col("turn"))
    return sorted_df.withColumn("opens_document", is_first_in_doc).withColumns(
        {
            "first_turn": coalesce("common_first", first("turn").over(full_window)),
            "n_documents": coalesce(
                "common_documents", count_if("opens_document").over(full_window)
            ),
        }
    )


def _find_frequent_lines(occurrences: DataFrame) -> DataFrame:
    """Aggregate statistics for lines that may fill half a partition (at most 10,000 rows)."""
    support = max(0.5 / get_shuffle_partitions(occurrences), _MIN_SUPPORT)
    sketch = occurrences.stat.freqItems(["hash_high"], support)
    candidates = sketch.select(explode("hash_high_freqItems").alias("hash_high"))
    return (
        occurrences.join(broadcast(candidates), "hash_high", "left_semi")
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.min("turn").alias("common_first"),
            count_distinct("turn").alias("common_documents"),
        )
    )


def _build_bitmaps_excluding(duplicates: DataFrame) -> DataFrame:
    word_index = expr(f"int(position div {_WORD_BITS})").alias("index")
    bit_mask = expr(f"shiftleft(1L, position % {_WORD_BITS})")
    words_df = (
        duplicates.groupBy("row_key", word_index)
        .agg(bitwise_not(bit_or(bit_mask)).alias("word"))
        .groupBy("row_key")
        .agg(sort_array(collect_list(struct("index", "word"))).alias("words"))
    )

    def encode_run(entry: Column, entry_index: Column) -> Column:
        prev_word_index = coalesce(get("words", entry_index - 1)["index"], lit(-1))
        run_length = entry["index"] - prev_word_index - 1
        return struct(run_length.alias("full_words"), entry["word"].alias("word"))

    return words_df.select("row_key", transform("words", encode_run).alias("keep"))


def _join_kept_lines(lines: Column, bitmap: Column) -> Column:
    full_word = lit(_KEEP_ALL).cast("bigint")

    def decode_run(entry: Column) -> Column:
        return concat(
            array_repeat(full_word, entry["full_words"]), array(entry["word"])
        )

    def is_kept(words: Column, position: Column) -> Column:
        word = coalesce(get(words, (position / _WORD_BITS).cast("int")), full_word)
        return bit_get(word, position % _WORD_BITS) == 1

    kept_lines = let(
        flatten(transform(bitmap, decode_run)),
        lambda words: F.filter(lines, lambda _, position: is_kept(words, position)),
    )
    return array_join(kept_lines, "\n")

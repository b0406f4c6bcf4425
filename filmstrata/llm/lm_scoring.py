"""Score documents with a Katz backoff model that is too large for a single machine.

Each token is routed to the shard that holds its n-gram. An observed n-gram contributes its
probability. An unseen one contributes its history's backoff weight and is looked up again, one word
shorter, in the next lower-order table. Shards return per-document sums, never per-token values.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from filmstrata.llm.documents import empty_if_null
from filmstrata.llm.floods import find_skewed_keys
from filmstrata.llm.katz import BLOCK_BYTES, KatzModel
from filmstrata.llm.ngram_tables import Entries, NgramTable, Routing
from filmstrata.llm.ngrams import (
    END,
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
from filmstrata.llm.ragged import lengths_to_offsets, batch_ranges
from filmstrata.llm.scratch import store

# A request holds n-grams ordered by document, the document keys (`owners`) and n-grams per key.
_REQUEST_FIELDS = ("grams", "owners", "lengths")
# A response holds document keys (`owners`) and `sums`, with a row per field and a column per key.
_SUM_FIELDS = ("ends", "n_tokens", "n_known", "base_score", "score")
_TOKENS_PER_BATCH = 1 << 19
_DOCS_PER_BATCH = 1 << 17
_NO_ID = -1


def score_documents(
    docs: DataFrame, model: KatzModel, pseudo_count: float = 0.5
) -> DataFrame:
    """Score every row of `docs`, including duplicates and rows with a null id.

    Returns `doc_id`, `n_tokens` (the words plus one end token), `n_known` (in-vocabulary tokens)
    and two log10 probabilities of the full text: `score` from the model, and `base_score` from a
    unigram baseline with additive smoothing of `pseudo_count`. Null or empty text is scored as a
    single end token. All other columns are dropped.
    """
    keyed_docs = _with_doc_keys(docs)
    scores = _log_probabilities(
        model.tables, _build_requests(keyed_docs, model.tables[-1], model.lexicon)
    )
    baseline = _score_baseline(keyed_docs, model, pseudo_count)
    totals = _aggregate_doc_totals(
        scores.union(baseline), model.tables[0].routing.shards
    )
    # Duplicate rows share a document key, so its end-token count is the number of copies.
    doc_id = when(col("variant") >= 0, col("id"))
    n_copies = col("ends")
    return totals.select(
        explode(array_repeat(doc_id, n_copies.cast("int"))).alias("doc_id"),
        *(
            (col(name) / n_copies).cast("bigint").alias(name)
            for name in ("n_tokens", "n_known")
        ),
        *((col(name) / n_copies).alias(name) for name in ("base_score", "score")),
    )


def _with_doc_keys(docs: DataFrame) -> DataFrame:
    """Key each text by `id` and `variant`, where `variant` is negative if the row has no id.

    Rows with the same id and text share a key. If there is skew, keys are salted by partition id
    and materialized so that every pass sees the same keys.
    """
    text_hash = xxhash64(empty_if_null())
    has_id = col("doc_id").isNotNull()
    keyed_docs = docs.select(
        coalesce(col("doc_id").cast("bigint"), text_hash).alias("id"),
        when(has_id, shiftrightunsigned(text_hash, 32))
        .otherwise(_NO_ID)
        .alias("variant"),
        empty_if_null().alias("text"),
        octet_length(empty_if_null()).alias("size"),
    )
    if not find_skewed_keys(docs):
        return keyed_docs
    salt = shiftleft(spark_partition_id().cast("bigint"), 32)
    return store(keyed_docs.withColumn("variant", col("variant").bitwiseXOR(salt)))


def _log_probabilities(tables: Sequence[NgramTable], requests: DataFrame) -> DataFrame:
    """Return partial `score` sums from the highest-order table, backing off recursively."""
    *lower_tables, highest_table = tables
    responses = store(
        highest_table.serve(requests, _lookup_with_backoff, "sums", *_REQUEST_FIELDS)
    )
    partial_scores = responses.select("owners", "sums")
    if not lower_tables:
        return partial_scores
    route_to_lower = partial(_route_requests, lower_tables[-1].routing)
    backoff_requests = map_array_batches(
        responses.drop("sums"), route_to_lower, "shard", *_REQUEST_FIELDS
    )
    return partial_scores.union(_log_probabilities(lower_tables, backoff_requests))


def _lookup_with_backoff(
    entries: Entries, requests: Iterator[ArrayBatch]
) -> Iterator[ArrayBatch]:
    for request in coalesce_batches(requests, "grams", _TOKENS_PER_BATCH):
        factors = entries.probability(request["grams"])
        is_unseen = factors == 0
        unseen_ngrams = request["grams"][:, is_unseen]
        factors[is_unseen] = entries.backoff(unseen_ngrams[:-1])
        backoff_request = {
            "grams": unseen_ngrams[1:],
            "lengths": _sum_by_doc(request, is_unseen),
        }
        yield _build_response(request, score=np.log10(factors)) | backoff_request


def _score_baseline(
    keyed_docs: DataFrame, model: KatzModel, pseudo_count: float
) -> DataFrame:
    smoothed_total = model.n_tokens + pseudo_count * (model.n_distinct + 1)

    def score_unigrams(
        entries: Entries, requests: Iterator[ArrayBatch]
    ) -> Iterator[ArrayBatch]:
        for request in coalesce_batches(requests, "grams", _TOKENS_PER_BATCH):
            counts = entries.count(request["grams"])
            yield _build_response(
                request,
                n_tokens=np.ones(len(counts)),
                n_known=counts > 0,
                ends=request["grams"][0] == END,
                base_score=np.log10((counts + pseudo_count) / smoothed_total),
            )

    unigrams = model.tables[0]
    return store(
        unigrams.serve(
            _build_requests(keyed_docs, unigrams, model.lexicon),
            score_unigrams,
            "owners",
            "sums",
        )
    )


def _build_requests(
    keyed_docs: DataFrame, table: NgramTable, lexicon: Lexicon
) -> DataFrame:
    """Build lookup requests against `table` for every token of every document."""
    order, routing = table.order, table.routing

    def iter_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[ArrayBatch]:
        for batch in batches:
            doc_keys = np.stack([batch["id"].to_numpy(), batch["variant"].to_numpy()])
            for start, end in batch_ranges(batch["size"].to_numpy(), BLOCK_BYTES):
                ngrams, lengths = extract_ngrams(
                    batch["text"][start:end], order, lexicon
                )
                yield {
                    "grams": ngrams,
                    "owners": doc_keys[:, start:end],
                    "lengths": lengths,
                }

    return make_array_batches(
        keyed_docs,
        lambda batches: _route_requests(routing, iter_requests(batches)),
        "shard",
        *_REQUEST_FIELDS,
    )


def _route_requests(
    routing: Routing, requests: Iterator[ArrayBatch]
) -> Iterator[ArrayBatch]:
    """Split requests by the shard that serves each token."""
    for request in requests:
        ngrams, doc_keys, lengths = (request[name] for name in _REQUEST_FIELDS)
        doc_indices = np.repeat(np.arange(len(lengths)), lengths)
        for shard, indices in group_by_shard(
            routing.server(ngrams, hash_ngrams(doc_keys)[doc_indices])
        ):
            shard_docs, counts = np.unique(doc_indices[indices], return_counts=True)
            arrays = ngrams.take(indices, 1), doc_keys[:, shard_docs], counts
            yield {"shard": shard} | dict(zip(_REQUEST_FIELDS, arrays))


def _sum_by_doc(request: ArrayBatch, token_values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(token_values, lengths_to_offsets(request["lengths"])[:-1])


def _build_response(request: ArrayBatch, **token_values: np.ndarray) -> ArrayBatch:
    sums = np.zeros((len(_SUM_FIELDS), len(request["lengths"])))
    for name, values in token_values.items():
        sums[_SUM_FIELDS.index(name)] = _sum_by_doc(request, values)
    return {"owners": request["owners"], "sums": sums}


def _aggregate_doc_totals(answers: DataFrame, shards: int) -> DataFrame:
    """Return one row of totals per document key, pre-aggregating per task before the shuffle."""

    def combine_and_route(batches: Iterator[ArrayBatch]) -> Iterator[ArrayBatch]:
        for totals in _merge_responses(batches, limit=3 * _DOCS_PER_BATCH):
            for shard, indices in group_by_shard(
                hash_ngrams(totals["owners"]) % shards
            ):
                yield {"shard": shard} | {
                    name: values.take(indices, 1) for name, values in totals.items()
                }

    def to_columns(totals: ArrayBatch) -> dict[str, np.ndarray]:
        return dict(
            zip(("id", "variant", *_SUM_FIELDS), (*totals["owners"], *totals["sums"]))
        )

    partial_sums = map_array_batches(
        answers, combine_and_route, "shard", "owners", "sums"
    )
    schema = ", ".join(
        ["id bigint", "variant bigint", *(f"{name} double" for name in _SUM_FIELDS)]
    )
    return array_batches_to_rows(
        partial_sums.repartitionById(shards, "shard"),
        to_columns,
        schema,
        _merge_responses,
    )


def _merge_responses(
    answers: Iterator[ArrayBatch], limit: float = np.inf
) -> Iterator[ArrayBatch]:
    """Sum responses by document key, flushing a batch once it reaches `limit` distinct keys."""
    buffer = []
    for batch in coalesce_batches(answers, "owners", _DOCS_PER_BATCH):
        (combined,) = coalesce_batches([*buffer, batch], "owners")
        doc_keys, group_ids = factorize_ngrams(combined["owners"])
        sums = np.stack([np.bincount(group_ids, row) for row in combined.pop("sums")])
        buffer = [{"owners": doc_keys, "sums": sums}]
        if doc_keys.shape[1] >= limit:
            yield buffer.pop()
    yield from buffer

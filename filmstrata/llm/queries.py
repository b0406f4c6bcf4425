"""Predefined queries, each applying one operator to a full table in a corpus directory.

Vocabulary files are read from the directory set in the TOKENIZER_DIR environment variable.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    sha2,
    transform,
    when,
)

from filmstrata.llm.bpe import decode, encode, count_token_ids
from filmstrata.llm.corpus import read_corpus_table
from filmstrata.llm.documents import in_fold, empty_if_null
from filmstrata.llm.katz import train_katz
from filmstrata.llm.line_dedup import drop_repeated_lines
from filmstrata.llm.lm_scoring import score_documents
from filmstrata.llm.packing import chunk_documents, pack_chunks
from filmstrata.llm.quality import THRESHOLD, score_quality
from filmstrata.llm.simhash import near_duplicate_groups
from filmstrata.llm.token_counts import with_token_counts
from filmstrata.llm.toxicity import train_toxicity, with_toxicity
from filmstrata.llm.vector_search import build_index, top_k
from filmstrata.llm.vocabulary import read_ranks, read_tokenizer, tokenizer_path

# The folds (out of five) held out when training the classifiers and the language model.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    deduped = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), with_counts=True
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(empty_if_null(), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on four of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = train_katz(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by integer inner product for every 50th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", lambda value: _floor_as_double(256 * value))
    )
    hits = top_k(build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), 5)
    return hits.withColumn("score", col("score").try_cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on four of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(CLASSIFIER_TEST_FOLD)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return with_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex(col("fingerprint")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    vocabulary = read_tokenizer(tokenizer_path("word_bpe_49k.json"))
    counts = with_token_counts(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum."""
    vocabulary = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    chunks = chunk_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-view and combined quality scores, trained on labels from four of five folds."""
    is_held_out = in_fold(CLASSIFIER_TEST_FOLD)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return score_quality(
        read_corpus_table(spark, data_dir, "documents"), labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "content_score",
        "metadata_score",
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    vocabulary = read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", encode("text", vocabulary).alias("ids")).select(
        "doc_id",
        count_token_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return (files("filmstrata.llm") / "sql" / f"{name}.sql").read_text("utf-8")


def to_hex(value: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(value), 16, "0"))


def _floor_as_double(value: Column) -> Column:
    """Apply `floor` but return a double, preserving very large and non-finite values."""
    return when(F.abs(value) < 2.0**53, floor(value)).otherwise(value)

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, which
provides the labels. All stages except the last preserve the input columns. Null text is treated as
empty. Every stage accepts duplicate rows, null ids and empty input; see the individual operators
for how these are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from filmstrata.llm.corpus import read_corpus_table
from filmstrata.llm.line_dedup import drop_repeated_lines
from filmstrata.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from filmstrata.llm.quality import drop_low_quality
from filmstrata.llm.simhash import drop_near_duplicates
from filmstrata.llm.toxicity import drop_toxic, train_toxicity
from filmstrata.llm.vocabulary import read_tokenizer, tokenizer_path
from filmstrata.session import build_session
from filmstrata.workspace import materialize_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by the co-trained quality classifier."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled subset of `docs`."""
    return drop_toxic(
        docs, train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across many documents and recompute `n_chars`."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one per group of near-duplicates."""
    return drop_near_duplicates(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, sequence and position in it."""
    tokenizer = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    return pack_chunks(chunk_documents(docs, tokenizer))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each stage's output to Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Write the training sequences of a corpus."
    )
    parser.add_argument("corpus", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()

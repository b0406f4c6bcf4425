"""Read a corpus: a directory of Parquet tables for documents, labels and embeddings."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.sources.dataset import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its schema from `TABLES`."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))

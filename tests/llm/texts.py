"""Builders for test documents. All texts here are made up for the tests."""

from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filmstrata.llm.corpus import TABLES
from filmstrata.llm.queries import reference_sql
from filmstrata.sources.dataset import table_path
from tests.rows import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "It's  WE'LL\n\n  they've 12345 ... !?  ",
    "\x00nul\x1c\x1f \x85next \xa0 no\xa0 break\u2028 line\u3000 wide \u2003\n",
    "İstanbul ΟΔΥΣΣΕΥΣ Straße É e\u0301 ǅ ﬁ ٣٤ ½",
    "日本語のテキスト 🎬👩\u200d👩\u200d👧 \ufeff",
    "a  <|endoftext|> b<|startoftext|><|ENDOFTEXT|> <|endoftext",
]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate text from synthetic words, of which a few are common and most are rare."""
    syllables = ["an", "er", "th", "on", "ble", "ré", "ung", "st", "ia", "co"]
    syllable_counts = rng.choices([1, 2, 3, 4], k=num_words)
    return (
        " ".join(
            "".join(rng.choices(syllables, k=count)) for count in syllable_counts
        ).capitalize()
        + "."
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return make_df(spark, "doc_id bigint, text string", list(rows))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns to `df`, each with its own name as the value."""
    return df.withColumns({name: lit(name) for name in names})


def run_reference_query(data_dir: str, query_name: str) -> list[tuple]:
    """Run a query's reference SQL in DuckDB and return the rows."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
        )
    return connection.execute(reference_sql(query_name)).fetchall()

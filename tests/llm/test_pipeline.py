"""The whole pipeline on a small corpus. Its insults and junk are made up for the test."""

from random import Random

import pytest

import corpus_pipeline
from filmstrata.llm.corpus import TABLES, read_corpus_table
from filmstrata.sources.dataset import table_path
from filmstrata.workspace import materialize_to_parquet
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_extra_columns
from tests.rows import make_df

FOOTER = "Erth anon stia coble ungré thon."
JUNK = range(40)
TOXIC = range(40, 80)
WITH_FOOTER = range(80, 90)
CLEAN = range(80, 240)
DUPLICATE_TO_ORIGINAL_ID = {240: 100, 241: 101}


def write_corpus(spark, data_dir, **tables):
    for name, rows in tables.items():
        make_df(spark, TABLES[name], rows).write.parquet(table_path(data_dir, name))
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's output rows for documents with extra columns prone to name collisions."""
    rng = Random(1)
    texts = {id: generate_text(rng, rng.randrange(20, 200)) for id in range(240)}
    texts |= {id: "$$$ ".join(texts[id].upper().split()) for id in JUNK}
    texts |= {id: f"{texts[id]} Zorgwump, you blixfud." for id in TOXIC}
    texts |= {id: f"{texts[id]}\n{FOOTER}" for id in WITH_FOOTER}
    texts[101] = generate_text(rng, 20_000)
    texts |= {240: texts[100], 241: f"{texts[101]} anon"}
    rows = [*texts.items(), (102, texts[102]), (None, generate_text(rng, 50))]
    rows += enumerate(EDGE_CASE_TEXTS, 300)
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[(id, text, "en", None, None) for id, text in rows],
        labels=[
            (id, int(id not in JUNK), int(id in TOXIC)) for id in range(240) if id % 4
        ],
    )
    extra_columns = ("score", "label", "keep", "fingerprint", "length", "offset")
    docs_df = with_extra_columns(
        read_corpus_table(spark, data_dir, "documents"), *extra_columns
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize_to_parquet(stage(spark, docs_df, data_dir))
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        results[name] = docs_df.collect()
    return results


def ids(rows):
    return sorted(row.doc_id for row in rows if row.doc_id in range(300))


def test_each_filter_drops_only_its_target_documents(outputs):
    assert ids(outputs["quality"]) == sorted(
        [*TOXIC, *CLEAN, *DUPLICATE_TO_ORIGINAL_ID, 102]
    )
    assert (
        ids(outputs["toxicity"])
        == ids(outputs["line_dedup"])
        == sorted([*CLEAN, *DUPLICATE_TO_ORIGINAL_ID, 102])
    )
    assert ids(outputs["near_dedup"]) == list(CLEAN)
    assert all(any(row.doc_id is None for row in rows) for rows in outputs.values())


def test_line_dedup_keeps_one_copy_and_updates_char_counts(outputs):
    rows = [row for row in outputs["line_dedup"] if row.text is not None]
    assert [row.doc_id for row in rows if FOOTER in row.text] == [max(WITH_FOOTER)]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_packing_preserves_token_counts_of_retained_documents(outputs, library_ids):
    retained_rows = outputs["near_dedup"]
    encoded = library_ids("byte_bpe_50k.json", [row.text for row in retained_rows])
    for row, tokens in zip(retained_rows, encoded):
        segment_lengths = [
            segment.length
            for segment in outputs["packing"]
            if segment.doc_id == row.doc_id
        ]
        assert sum(segment_lengths) == len(tokens) + 1


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents=[], labels=[])
    assert corpus_pipeline.run(spark, data_dir).isEmpty()

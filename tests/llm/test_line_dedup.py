"""Test line deduplication against SQL and brute-force reference implementations."""

from collections import defaultdict
from random import Random

import pytest

from filmstrata.llm import queries
from filmstrata.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_reference_query,
    make_documents_df,
    generate_text,
    with_extra_columns,
)

BOILERPLATE_LINE = "All rights are reserved here"


def deduplicate_lines_brute_force(rows, select_owner=max):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(id)
    owner_by_line = {
        line: select_owner(ids, key=lambda id: float("-inf") if id is None else id)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if owner_by_line.get(normalize(line), id) == id
        ]
        yield id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.repeated_lines(spark, sample),
        run_reference_query(sample, "repeated_lines"),
    )


@pytest.mark.parametrize("pick", [max, min])
def test_matches_brute_force_for_common_rare_and_edge_case_lines(
    spark, as_if_large, pick
):
    rng = Random(1)
    lines = [generate_text(rng, 6) for _ in range(400)]
    lines += [BOILERPLATE_LINE, f" \t{BOILERPLATE_LINE.upper()}\r", "é" * 19] * 70
    lines += ["É" * 20, "é" * 20, f"\xa0{BOILERPLATE_LINE}", ""] * 3
    rows = [(id - 50, "\n".join(rng.choices(lines, k=8))) for id in range(200)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 500),
        rows[0],
        (rows[1][0], BOILERPLATE_LINE),
        (None, f"x\n{BOILERPLATE_LINE}"),
    ]
    rows.append(
        (-3, "\n".join(rng.choices(["x", BOILERPLATE_LINE], [200, 1], k=100_000)))
    )
    docs = make_documents_df(spark, rows)
    deduplicated = drop_repeated_lines(
        docs, with_counts=True, highest_id_first=pick is max
    )
    assert_same_rows(deduplicated, deduplicate_lines_brute_force(rows, pick))


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    rows = [
        (1, "x\n" * 130 + BOILERPLATE_LINE + "\nx" * 500),
        (2, BOILERPLATE_LINE),
        (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
    ]
    bitmaps = build_keep_bitmaps(make_documents_df(spark, rows)).select(
        "row_key.doc_id", "keep"
    )
    assert_same_rows(bitmaps, [(1, [(2, ~0b100)]), (2, [(0, ~0b1)])])


def test_preserves_extra_columns_regardless_of_name(spark):
    names = ("keep", "row_key", "line", "position", "n_lines", "________", "a.b")
    docs = with_extra_columns(
        make_documents_df(spark, enumerate([BOILERPLATE_LINE] * 3)), *names
    )
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated, [(0, "", *names), (1, "", *names), (2, BOILERPLATE_LINE, *names)]
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    assert drop_repeated_lines(make_documents_df(spark, [])).isEmpty()
    build_keep_bitmaps(make_documents_df(spark, [(1, BOILERPLATE_LINE)])).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan
    assert (
        plan.split("Window")[-1]
        .split("Exchange")[1]
        .startswith(" rangepartitioning(hash_high")
    )

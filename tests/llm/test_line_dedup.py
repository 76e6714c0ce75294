"""Tests for line-level deduplication across documents."""

from __future__ import annotations

import duckdb

from adtally.llm.line_dedup import (
    LINE_DEDUP_SQL,
    dedup_lines,
    drop_duplicate_lines,
    run_line_dedup,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, table_of
from tests.support import bag

FOOTER = "Twenty letters long."


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(LINE_DEDUP_SQL).to_arrow_table()
    assert bag(run_line_dedup(spark, sample_dir)) == bag(expected)


def test_thresholds_normalization_and_duplicate_rows(spark, at_scale):
    short_line = "é" * 19
    two_doc_line = "a line in two documents only"
    accented_line = "é" * 20
    cases = [
        (1, f"a\n{FOOTER}\n\n{FOOTER}\nb\n", "a\n\nb\n", 6, 2),
        (2, f" \t{FOOTER.upper()}\r", "", 1, 1),
        (2, f"same id\n{FOOTER}", "same id", 2, 1),
        (9, f"{FOOTER}\n{FOOTER}", f"{FOOTER}\n{FOOTER}", 2, 0),
        *[(None, text, text, 1, 0) for text in (FOOTER, two_doc_line)],
        *[(doc_id, short_line, short_line, 1, 0) for doc_id in (10, 11, 12)],
        *[(doc_id, two_doc_line, two_doc_line, 1, 0) for doc_id in (13, 13, 14)],
        *[(doc_id, accented_line, accented_line, 1, 0) for doc_id in (15, 16)],
        (17, accented_line.upper(), accented_line.upper(), 1, 0),
        *[
            (20, text, text, (text or "").count("\n") + 1, 0)
            for text in EDGE_CASE_TEXTS
        ],
    ]
    actual = dedup_lines(make_docs_df(spark, [case[:2] for case in cases]))
    assert bag(actual) == bag((doc_id, *expected) for doc_id, _, *expected in cases)


def test_long_text_is_fully_deduplicated(spark):
    lines = [f"this is line number {number}" for number in range(60_000)]
    shared_text = "\n".join(lines[1::2])
    docs = make_docs_df(
        spark, [(1, "\n".join(lines)), (2, shared_text), (3, shared_text)]
    )
    assert dedup_lines(docs).filter("doc_id = 1").first().text == "\n".join(lines[::2])


def test_drops_emptied_documents_and_updates_n_chars(spark):
    rows = [
        (1, f"{FOOTER}\n ", 22),
        (2, f"né\n{FOOTER}", 23),
        (3, FOOTER, None),
        (4, "", 0),
    ]
    docs = table_of(spark, rows, "doc_id BIGINT, text STRING, n_chars BIGINT")
    assert bag(drop_duplicate_lines(docs)) == bag([(2, "né", 2), *rows[2:]])

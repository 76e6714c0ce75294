"""Test that every job and pipeline stage handles empty input, null rows and column name conflicts."""

from __future__ import annotations

import re
from functools import partial
from pathlib import Path

import pytest

import corpus_pipeline
from adtally import cli, llm
from adtally.llm.corpus import Corpus
from adtally.session import execute_in_parallel
from tests.llm.support import CORPUS_SCHEMAS, junk, generate_prose, write_corpus
from tests.support import bag, to_tuples
from tests.test_executor_loss import simulate_executor_loss

JOBS = {
    name: job
    for name, job in cli.find_jobs([llm]).items()
    if name != "warc_derivatives"
}

# Extract every quoted name from the package source, which covers all column names it uses.
PACKAGE_SOURCE = "".join(
    file.read_text() for file in Path(llm.__file__).parent.glob("*.py")
)
CONFLICTING_COLUMN_NAMES = sorted(
    {*re.findall(r'"([a-z_]+)"', PACKAGE_SOURCE), "_key_", "a.b c"}
)


def build_all_results(spark, corpus_dir):
    """Build the result DataFrame of every job and stage, each in its own Spark session."""

    def run_stage(stage, session, data_dir):
        return stage(session, Corpus(session, data_dir).documents, data_dir)

    stages = {
        f"stage {name}": partial(run_stage, stage)
        for name, stage in corpus_pipeline.STAGES
    }
    jobs = JOBS | stages
    tasks = [partial(job, spark.newSession(), corpus_dir) for job in jobs.values()]
    return dict(zip(jobs, execute_in_parallel(spark, *tasks), strict=True))


def collect_all_results(spark, results):
    """Collect the rows of each result, rounding floats to ignore floating-point error."""

    def collect_rows(df):
        return bag(
            repr(
                [
                    round(value, 9) if isinstance(value, float) else value
                    for value in row
                ]
            )
            for row in to_tuples(df)
        )

    collected = execute_in_parallel(
        spark, *[partial(collect_rows, df) for df in results.values()]
    )
    return dict(zip(results, collected, strict=True))


def test_empty_input_returns_no_rows(spark, tmp_path):
    actual = collect_all_results(
        spark, build_all_results(spark, write_corpus(tmp_path))
    )
    assert not any(actual.values())


def test_all_null_rows_are_preserved(spark, tmp_path):
    data_dir = write_corpus(tmp_path, **dict.fromkeys(CORPUS_SCHEMAS, [{}, {}]))
    actual = collect_all_results(spark, build_all_results(spark, data_dir))
    counts = {name: rows.total() for name, rows in actual.items()}
    assert counts == dict.fromkeys(counts, 2) | {"jaccard_join": 0}


def test_results_are_unaffected_by_extra_columns_or_executor_loss(spark, tmp_path):
    texts = [
        f"{generate_prose(seed % 15, 60)}\n{generate_prose(seed // 4, 50)}"
        for seed in range(30)
    ]
    texts += [
        junk(1),
        generate_prose(50, 60),
        generate_prose(50, 60),
        "You are an idiot.",
    ]
    tables = {
        "documents": [{"doc_id": i, "text": text} for i, text in enumerate(texts)],
        "labels": [
            {"doc_id": i, "quality": int(i != 30), "toxic": i // 33} for i in range(34)
        ],
        "pages": [{"page_id": i, "url": f"http://site.test/en/{i}"} for i in range(34)],
        "benchmark": [{"item_id": 1, "text": generate_prose(3, 60)}],
    }
    baseline = build_all_results(spark, write_corpus(tmp_path / "plain", **tables))
    wide = build_all_results(
        spark, write_corpus(tmp_path / "wide", CONFLICTING_COLUMN_NAMES, **tables)
    )
    documents = Corpus(spark, str(tmp_path / "wide")).documents
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert wide[f"stage {name}"].dtypes == documents.dtypes
    projected = {name: df.select(baseline[name].columns) for name, df in wide.items()}
    expected = collect_all_results(spark, baseline)
    assert collect_all_results(spark, projected) == expected
    simulate_executor_loss(spark)
    assert collect_all_results(spark, baseline) == expected


@pytest.mark.usefixtures("spark")
def test_job_runs_from_cli(sample_dir, store):
    path_args = ["--data", sample_dir, "--output", store.location]
    cli.main(
        ["quality_rules", *path_args, "--min-probability", "1.1", "--show", "0"], [llm]
    )
    assert bag(store.table("quality_rules").read().select("kept").distinct()) == {
        (False,): 1
    }

"""End-to-end test of the corpus pipeline on a synthetic corpus with one case per stage."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from adtally.llm.bpe import Vocabulary
from tests.llm.support import collect_by_id, edited, generate_prose, write_corpus


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = "Subscribe to our newsletter today."
    item = generate_prose(0, 40)
    long_text = generate_prose(1, 50_000)
    expected = {
        1: generate_prose(2, 200),
        2: generate_prose(3, 200),
        3: f"{generate_prose(4, 200)}\n{footer}",
        8: generate_prose(5, 100),
        20: None,
        21: "",
        22: long_text,
    }
    texts = expected | {
        1: f"{expected[1]}\n{footer}",
        2: f"{footer}\n{expected[2]}",
        4: edited(expected[1], 2, 0),
        5: f"{generate_prose(6, 100)} {item}",
        6: expected[8],
        7: expected[8],
        # If the toxicity filter did not drop this document first, line dedup would keep its footer.
        9: f"{generate_prose(7, 100)} You are an idiot.\n{footer}",
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*texts.items(), (22, long_text)]
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[{"item_id": 1, "text": item}]
    )
    actual = collect_by_id(corpus_pipeline.run(spark, data_dir))
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids)
        for row in actual.values()
    )
    decoded = Vocabulary.load().decode(
        pa.array([row.token_ids for row in actual.values()])
    )
    assert dict(zip(actual, decoded.to_pylist(), strict=True)) == {
        doc_id: (text or "").encode() for doc_id, text in expected.items()
    }

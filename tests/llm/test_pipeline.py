"""Per-stage and end-to-end tests for the corpus pipeline. The toxic text and email address are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import random_text, with_conflicting_columns, write_corpus
from tillwise.llm.piece_coding import decode
from tillwise.llm.piece_model import load_piece_model

BENCHMARK_PASSAGE = random_text(500, 25)
TEXTS = {
    **{
        doc_id: random_text(doc_id, 80) + " snarfle" * (doc_id % 4 == 0)
        for doc_id in range(100)
    },
    100: "you snarfle",
    101: random_text(101, 3_000),
    102: random_text(101, 3_000) + " more",
    103: f"{random_text(103, 40)} {BENCHMARK_PASSAGE.title()}.",
    104: "write to nobody@example.com today",
    105: None,
    106: "",
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None if doc_id % 2 else "en",
            "n_chars": len(text or ""),
        }
        for doc_id, text in TEXTS.items()
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=pa.Table.from_pylist(docs + docs[1:2]),
        labels=pa.table(
            {
                "doc_id": range(100),
                "toxic": [int(doc_id % 4 == 0) for doc_id in range(100)],
            }
        ),
        benchmark=pa.table({"item_id": [1], "text": [BENCHMARK_PASSAGE]}),
    )


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, corpus):
    result = (
        corpus_pipeline.run(spark, corpus)
        .withColumn("decoded", decode("token_ids", load_piece_model()))
        .collect()
    )
    assert sorted(row.doc_id for row in result) == [
        doc_id for doc_id in range(100) if doc_id % 4
    ] + [101, 104, 105]
    for row in result:
        assert row.text == (TEXTS | {104: "write to [EMAIL] today"})[row.doc_id]
        assert (row.decoded, row.n_chars, row.n_tokens) == (
            row.text or "",
            len(row.text or ""),
            len(row.token_ids),
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_columns_on_empty_input(spark, corpus, name, stage):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id < 0"),
        "score",
        "spans",
    )
    result_df = stage(spark, docs, corpus)
    added_dtypes = (
        [("token_ids", "array<int>"), ("n_tokens", "bigint")]
        if name == "sentencepiece"
        else []
    )
    assert result_df.dtypes == docs.dtypes + added_dtypes and result_df.collect() == []

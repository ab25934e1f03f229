"""Tests that encoding, decoding and token counting match the SentencePiece library."""

from __future__ import annotations

import os
import random
from functools import cache
from pathlib import Path

import pytest
import sentencepiece

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    rows,
    read_arrow_table,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, get_physical_plan
from tillwise.llm import transducer
from tillwise.llm.lattice import Lattice, piece_starts
from tillwise.llm.piece_coding import decode, encode
from tillwise.llm.piece_model import DEFAULT_MODEL, load_piece_model
from tillwise.llm.queries import piece_encodings, token_counts
from tillwise.llm.token_counts import TokenCounter, count_tokens

# Serialized model type and vocabulary size, as they appear in the model file for BPE, unigram and word models.
BPE, UNIGRAM, WORD = (
    bytes([0x18, model_type, 0x20, 0x80, 0xFA, 0x01]) for model_type in (2, 1, 3)
)


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return load_piece_model(str(model_file))


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def hard_texts(model) -> list[str]:
    """Return adversarial texts, including repetitions with length-dependent encodings and random piece sequences."""
    rng, pieces = random.Random(0), list(model.pieces)
    repetitive_texts = [
        unit * length + "a"
        for unit in (" ", "a", "-", "ab", "\r", "𓀀")
        for length in (*range(1, 35), 129, 1_001)
    ]
    random_texts = [
        "".join(rng.choices(pieces[: rng.choice([40, 600, 32_000])], k=30))
        for _ in range(400)
    ]
    return (
        [text or "" for text in EDGE_CASE_TEXTS]
        + repetitive_texts
        + random_texts
        + [Path(__file__).read_text(encoding="utf-8")]
    )


def test_lattice_encoding_matches_sentencepiece(spark, model, library, hard_texts):
    encoded = collect_as_dict(
        encode(make_documents(spark, hard_texts), model, common_words=50),
        "doc_id",
        "token_ids",
    )
    assert encoded == dict(enumerate(library.encode(hard_texts)))


def test_lattice_plan_has_no_python_udf_or_extra_shuffle(spark, model):
    words_df = (
        make_documents(spark, [" hello"])
        .withColumnRenamed("text", "word")
        .repartition(2, "doc_id")
    )
    plan = get_physical_plan(Lattice(spark, model).encode(words_df, ["doc_id"])).split(
        "\n\n"
    )[0]
    assert "Python" not in plan and plan.count(" Exchange") == 1


def test_unigram_model_selects_highest_scoring_segmentation(
    spark, model_file, tmp_path
):
    (tmp_path / "unigram.model").write_bytes(
        model_file.read_bytes().replace(BPE, UNIGRAM)
    )
    model = load_piece_model(str(tmp_path / "unigram.model"))
    id_to_piece = {piece.id: text for text, piece in model.pieces.items()}

    @cache
    def compute_best_score(word: str) -> float:
        prefixes = (word[:length] for length in range(1, len(word) + 1))
        return max(
            (
                model.pieces[prefix].score + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
                if prefix in model.pieces
            ),
            default=0,
        )

    words = [" " + random_text(seed, 3).replace(" ", "") for seed in range(100)]
    words_df = make_documents(spark, words).withColumnRenamed("text", "word")
    for doc_id, token_ids in (
        Lattice(spark, model).encode(words_df, ["doc_id"]).collect()
    ):
        pieces, starts = [
            id_to_piece[token_id] for token_id in token_ids
        ], piece_starts(words[doc_id], model)
        assert pieces == [
            words[doc_id][start:end] for start, end in zip(starts, [*starts[1:], None])
        ]
        assert sum(model.pieces[piece].score for piece in pieces) == compute_best_score(
            words[doc_id]
        )
    with pytest.raises(ValueError, match="Only a BPE model"):
        TokenCounter(model)


def test_rejects_unsupported_model_type(model_file, tmp_path):
    (tmp_path / "word.model").write_bytes(model_file.read_bytes().replace(BPE, WORD))
    with pytest.raises(ValueError, match="other than BPE or unigram"):
        load_piece_model(str(tmp_path / "word.model"))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(0)
    id_sequences = [
        rng.choices(
            [0, 1, 2, 35, 229, 153, 132, 259, 264, 28705, 30575], k=rng.randrange(6)
        )
        for _ in range(500)
    ]
    ids_df = spark.createDataFrame(
        [*enumerate(id_sequences), (-1, None), (-2, [None, 32_000, -5])],
        "number int, ids array<int>",
    )
    decoded = collect_as_dict(
        ids_df.withColumn("text", decode("ids", model)), "number", "text"
    )
    assert decoded == dict(enumerate(map(library.decode, id_sequences))) | {
        -1: "",
        -2: library.decode([0, 0, 0]),
    }


def test_edge_case_rows_are_encoded_and_counted_independently(spark, model, library):
    records = [
        (1, "twice over"),
        (1, "twice over"),
        (1, "another"),
        (None, None),
        (None, "no id"),
        (2, random_text(1, 50_000)),
    ]
    docs = with_conflicting_columns(
        rows(spark, records), "token_ids", "n_tokens", "numbers", "rare_ids"
    )
    results = count_tokens(encode(docs, model), model).collect()
    assert len(results) == len(records) and {
        (row.key, row.numbers, row.rare_ids) for row in results
    } == {("mine",) * 3}
    assert all(
        row.token_ids == library.encode(row.text or "")
        and row.n_tokens == len(row.token_ids)
        for row in results
    )
    assert count_tokens(encode(make_documents(spark, []), model), model).collect() == []


@pytest.mark.parametrize("chunk_length", [3, 17, 128])
def test_token_counts_are_independent_of_chunk_length(
    model, library, hard_texts, chunk_length
):
    counts = TokenCounter(model, chunk_length).count(to_string_array(hard_texts))
    assert counts.to_pylist() == [
        len(token_ids) for token_ids in library.encode(hard_texts)
    ]


def test_token_counts_are_correct_after_transducer_cache_eviction(
    model, library, hard_texts, monkeypatch
):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 10)
    counter = TokenCounter(model)
    for text in hard_texts[-3:]:
        assert counter.count(to_string_array([text])).to_pylist() == [
            len(library.encode(text))
        ]


def test_tokenizer_queries_match_sentencepiece(spark, tiny, library):
    docs = read_arrow_table(tiny, "documents").to_pylist()
    token_ids_by_doc = {doc["doc_id"]: library.encode(doc["text"]) for doc in docs}
    assert sorted(map(tuple, piece_encodings(spark, tiny).collect())) == [
        (doc_id, len(token_ids_by_doc[doc_id]), token_ids_by_doc[doc_id], True)
        for doc_id in sorted(token_ids_by_doc)
    ]
    doc_stats = [
        (doc["doc_id"], len(doc["text"].encode()), len(token_ids_by_doc[doc["doc_id"]]))
        for doc in docs
    ]
    assert sorted(map(tuple, token_counts(spark, tiny).collect())) == sorted(
        (*stats, stats[2] > 4_096) for stats in doc_stats
    )

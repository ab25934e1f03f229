"""Tests for the language model: exact counts, normalized probabilities, and improvement on held-out text."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_sql_definition,
    make_documents,
    rows,
    read_arrow_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dict
from tillwise.llm.language_model import score_texts, train_language_model
from tillwise.llm.maxent import INITIAL_UPDATE_COUNT, LEARNING_RATE, MaxEnt
from tillwise.llm.queries import language_model_scores

SMALL_MODEL_PARAMS = {"classes": 8, "hash_bits": 10}


def cyclic_text(seed: int, num_words: int = 200) -> str:
    """Generate text that cycles through a 20-word vocabulary with occasional random jumps."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(num_words):
        word_id = rng.randrange(20) if rng.random() < 0.1 else (word_id + 1) % 20
        words.append(f"n{word_id}")
    return " ".join(words)


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_documents(
    spark, tiny
):
    docs = read_arrow_table(tiny, "documents")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in docs["doc_id"].to_pylist()
    ]
    expected = run_sql_definition(
        "unigram_scores",
        documents=docs,
        folds=docs.select(["doc_id"]).append_column("held_out", [held_out]),
    )
    scores = language_model_scores(spark, tiny).toArrow()
    assert_same_rows(scores.drop_columns("score"), expected)
    held_out_scores = scores.filter(scores["held_out"]).to_pandas()
    assert (held_out_scores.score > held_out_scores.base_score).mean() > 0.9


def test_sharded_model_learns_word_order_and_uses_exact_rare_word_counts(spark):
    texts = [cyclic_text(seed) for seed in range(150)] + EDGE_CASE_TEXTS
    model = train_language_model(
        make_documents(spark, texts),
        common_tokens=21,
        shard_tokens=3_000,
        **SMALL_MODEL_PARAMS,
    )
    ordered_text = cyclic_text(999)
    shuffled_text = " ".join(random.Random(0).sample(ordered_text.split(), 200))
    records = [
        (1000, ordered_text),
        (1001, shuffled_text),
        (1002, "unseen one"),
        *enumerate(texts),
    ]
    scores_df = score_texts(
        with_conflicting_columns(
            rows(spark, records + records[:1] + [(None, "one")]), "score"
        ),
        model,
    )

    scores_by_id = collect_as_dict(scores_df, "doc_id", "score")
    assert scores_by_id[1000] / 200 > -0.5 and scores_by_id[1001] / 200 < -1.3
    docs = pa.table(dict(zip(["doc_id", "text"], zip(*records))))
    folds = pa.table(
        {
            "doc_id": docs["doc_id"],
            "held_out": [doc_id >= 1000 for doc_id, _ in records],
        }
    )
    expected = run_sql_definition(
        "unigram_scores", documents=docs, folds=folds
    ).drop_columns(["held_out", "train_tokens"])
    assert_same_rows(scores_df.dropna().distinct().drop("score"), expected)
    assert scores_df.count() == len(records) + 2


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_language_model(make_documents(spark, []), **SMALL_MODEL_PARAMS)
    (row,) = score_texts(make_documents(spark, ["two words"]), model).collect()
    assert row[:4] == (0, 3, 0, 0) and row.score == pytest.approx(
        -3 * np.log10(32), rel=1e-4
    )
    assert score_texts(make_documents(spark, []), model).collect() == []


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(rng.random((4, 4)), hash_bits=6)
    model.learn(rng.integers(0, 5, 9_000), np.array([9_000]))
    continuations = np.array([[3, 1, 4, symbol] for symbol in range(16)])
    next_symbol_log_probs = model.log10_probabilities(
        continuations.ravel(), np.full(16, 4)
    )[3::4]
    assert (10**next_symbol_log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_minibatch_accumulates_gradients_for_repeated_weight_rows():
    symbols = np.random.default_rng(0).integers(0, 16, 500)
    lengths = np.array([300, 200])
    model = MaxEnt.untrained(np.ones((4, 4)), hash_bits=9)
    choices = model.choices(symbols, lengths)
    update_counts = np.bincount(choices.rows.ravel(), minlength=len(model.uses))
    gradients = np.zeros(model.weights.shape)
    for row_indices in choices.rows:
        np.add.at(gradients, row_indices, np.eye(4)[choices.outcomes] - 1 / 4)
    step_sizes = np.minimum(
        LEARNING_RATE / np.sqrt(INITIAL_UPDATE_COUNT + update_counts),
        1 / np.maximum(update_counts, 1),
    )
    model.learn(symbols, lengths)
    assert model.weights == pytest.approx(gradients * step_sizes[:, None], abs=1e-6)
    assert np.array_equal(model.uses, INITIAL_UPDATE_COUNT + update_counts)


def test_skip_gram_features_learn_non_adjacent_dependencies():
    symbols = np.random.default_rng(0).integers(8, 16, 60_000)
    symbols[::3] = np.arange(20_000) % 8
    model = MaxEnt.untrained(np.ones((4, 4)), hash_bits=12)
    model.learn(symbols, np.array([len(symbols)]))
    assert (
        10 ** model.log10_probabilities(symbols[:300], np.array([300]))[3::3].mean()
        > 0.8
    )


def test_training_is_stable_on_single_repeated_symbol():
    model = MaxEnt.untrained(np.ones((4, 4)), hash_bits=6)
    model.learn(np.full(50_000, 7), np.array([50_000]))
    assert -0.02 < model.log10_probabilities(np.full(9, 7), np.array([9]))[-1] <= 0

"""Tests for exact nearest-neighbour search and toxicity scoring of held-out documents. The insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    rows,
    read_arrow_table,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, get_physical_plan, collect_sorted_rows
from tillwise.llm.block_max import BlockMaxIndex, SparseRows
from tillwise.llm.calibration import calibrate, sigmoid
from tillwise.llm.queries import toxicity_scores
from tillwise.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

INSULTS = ["grobnitz", "grobnitzes", "snarfle", "plonkwit", "zibberfool"]


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(np.nonzero(dense)[1], dense[dense > 0], (dense > 0).sum(axis=1))


def make_text(number: int) -> str:
    insults = random.Random(number).sample(INSULTS, 2) if number % 5 == 0 else []
    return " ".join(
        [random_text(number, 60, 400), *insults, random_text(-number, 60, 400)]
    )


def make_labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    # One toxic text has many near-duplicates, whose benign words must not be learned as toxic features.
    texts = (
        [make_text(doc_id) for doc_id in range(300)]
        + [f"{random_text(7, 80)} snarfle copy{n}" for n in range(30)]
        + EDGE_CASE_TEXTS
    )
    labels = [
        (doc_id, int(doc_id % 5 == 0 if doc_id < 300 else doc_id < 330))
        for doc_id in range(len(texts))
    ]
    return train_toxicity(
        make_documents(spark, texts),
        make_labels(spark, [*labels, *labels[:9], (1, None), (None, 1), (9_999, 1)]),
    )


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_index_matches_brute_force_search_including_ties(block_size):
    rng = np.random.default_rng(block_size)
    examples, queries = (
        rng.integers(1, 3, (size, 12)) * (rng.random((size, 12)) < 0.2) / 4
        for size in (300, 80)
    )
    neighbours, similarities = BlockMaxIndex(
        to_sparse_rows(examples), 12, block_size
    ).nearest(to_sparse_rows(queries), 5)
    dot_products = queries @ examples.T
    top_indices = np.argsort(-dot_products, axis=1, kind="stable")[:, :5]
    assert np.array_equal(
        similarities, np.take_along_axis(dot_products, top_indices, axis=1)
    )
    assert np.array_equal(neighbours, np.where(similarities > 0, top_indices, -1))


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.linspace(1, 0.1, 6_400)[:, None]), 1)
    scanned_blocks = []
    original_open = index._open
    monkeypatch.setattr(
        index,
        "_open",
        lambda queries, blocks: scanned_blocks.extend(blocks)
        or original_open(queries, blocks),
    )
    assert index.nearest(to_sparse_rows(np.ones((1, 1))), 3)[0].tolist() == [
        [0, 1, 2]
    ] and scanned_blocks == [0]


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    assert calibrate(
        scores, rng.random(len(scores)) < sigmoid(2 * scores - 1)
    ) == pytest.approx((2, -1), abs=0.1)


def test_classifies_unseen_documents_with_evidence(spark, model):
    scored_df = score_toxicity(
        make_documents(spark, map(make_text, range(1_000, 1_200)), first_id=1_000),
        model,
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    for row in scored_df.collect():
        assert row.score > 0.8 if row.doc_id % 5 == 0 else row.score < 0.2
        similarities = [example.similarity for example in row.evidence]
        assert similarities == sorted(similarities, reverse=True)
        assert row.doc_id % 5 or all(example.toxic for example in row.evidence)


def test_scoring_covers_full_text_and_unseen_word_forms(spark, model):
    texts = [
        random_text(1, 100_000, 400) + " Plonkwit!",
        "you grobnitzy",
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_as_dict(
        score_toxicity(make_documents(spark, texts), model), "doc_id", "score"
    )
    assert [scores[doc_id] > 0.5 for doc_id in range(len(texts))] == [True, True] + [
        False
    ] * len(EDGE_CASE_TEXTS)


def test_distinguishes_single_from_repeated_term_occurrences(spark):
    texts = [
        random_text(doc_id, 100, 400) + " snarfle" * [6, 1, 0, 0, 0][doc_id % 5]
        for doc_id in range(205)
    ]
    labels_df = make_labels(
        spark, ((doc_id, int(doc_id % 5 == 0)) for doc_id in range(200))
    )
    docs_df = make_documents(spark, texts)
    filtered_df = drop_toxic(
        docs_df.where("doc_id >= 200"), train_toxicity(docs_df, labels_df)
    )
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (201,),
        (202,),
        (203,),
        (204,),
    ]


def test_learns_shared_stem_from_few_examples(spark):
    toxic_phrases = [
        " ".join(f"blarg{i}{suffix}" for suffix in "aeiou") for i in range(6)
    ]
    suffixes = [
        *toxic_phrases[:5],
        *["blargo"] * 4,
        *[""] * 191,
        toxic_phrases[5],
        "blargo",
        "blank bland black blade",
    ]
    docs_df = make_documents(
        spark,
        (f"{random_text(i, 100, 400)} {suffix}" for i, suffix in enumerate(suffixes)),
    )
    model = train_toxicity(
        docs_df, make_labels(spark, ((i, int(i < 5)) for i in range(200)))
    )
    assert model.examples.value.terms.words.to_pylist() == ["blarg"]
    assert collect_sorted_rows(
        drop_toxic(docs_df.where("doc_id >= 200"), model).select("doc_id")
    ) == [(201,), (202,)]


def test_benign_words_sharing_an_insult_prefix_are_not_flagged(spark, model):
    assert (
        drop_toxic(
            make_documents(spark, ["a snack for the group", "the plot grows"]), model
        ).count()
        == 2
    )


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    docs_df = with_conflicting_columns(
        rows(spark, [(1, None), (1, None), (None, "fine"), (2, "snarfle")]),
        "score",
        "evidence",
    )
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        docs_df.where("doc_id IS DISTINCT FROM 2")
    )
    assert drop_toxic(make_documents(spark, []), model).collect() == []


def test_model_trained_without_labels_drops_nothing(spark):
    docs_df = make_documents(spark, ["snarfle", None])
    assert (
        drop_toxic(docs_df, train_toxicity(docs_df, make_labels(spark, []))).count()
        == 2
    )


def test_index_respects_max_postings(spark):
    labels_df = make_labels(
        spark, ((doc_id, int(doc_id % 5 == 0)) for doc_id in range(200))
    )
    bounded_model = train_toxicity(
        make_documents(spark, map(make_text, range(200))), labels_df, max_postings=40
    )
    assert 0 < len(bounded_model.examples.value.index.weights) <= 40


def test_scores_are_accurate_and_calibrated_on_held_out_labels(spark, small):
    scores = toxicity_scores(spark, small).toPandas()
    assert (
        len(scores) == read_arrow_table(small, "documents").num_rows
        and scores.score.between(0, 1).all()
    )
    held_out = scores[scores.held_out].merge(
        read_arrow_table(small, "labels").to_pandas()
    )
    assert (held_out.predicted == held_out.toxic).mean() > 0.95
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.03)

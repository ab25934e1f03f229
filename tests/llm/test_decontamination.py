"""Tests that benchmark contamination detection matches a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_sql_definition,
    make_documents,
    random_text,
    rows,
    read_arrow_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tillwise.llm.batches import lengths_to_offsets
from tillwise.llm.decontamination import drop_contaminated, find_contamination
from tillwise.llm.queries import benchmark_contamination
from tillwise.llm.wu_manber import WuManber


def items(spark, *texts):
    return make_documents(spark, texts, first_id=9).withColumnRenamed(
        "doc_id", "item_id"
    )


def build_matcher(patterns) -> WuManber:
    lengths = np.array([len(pattern) for pattern in patterns])
    return WuManber(np.concatenate(patterns), lengths_to_offsets(lengths)[:-1], lengths)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=7), min_size=1, max_size=8
    ),
    st.integers(0, 700),
)
def test_matcher_finds_each_occurrence_exactly_once(patterns, length):
    text = random.Random(length).choices([-1, 0, 0, 1, 1, 2], k=length)
    actual = [
        match
        for batch in build_matcher(patterns).find(np.array(text, int))
        for match in zip(*batch)
    ]
    expected = [
        (start, pattern_id)
        for start in range(length)
        for pattern_id, pattern in enumerate(patterns)
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(actual) == expected


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    matcher = build_matcher(rng.integers(0, 1_000, (50, 10)))
    assert (
        len(matcher.stops(rng.integers(0, 1_000, 100_000))) < 100
        and matcher.shifts.mean() > 7.9
    )


def test_contamination_query_matches_reference_sql(spark, tiny, tmp_path):
    texts = EDGE_CASE_TEXTS + [
        random_text(seed, 80, vocabulary=3).replace(" ", ", ", 3).title()
        for seed in range(30)
    ]
    passages = [None, "", "?!", "ONE"] + [
        random_text(100 + seed, 4 + seed % 12, vocabulary=3) for seed in range(60)
    ]
    item_ids = [None if i == 7 else i % 50 for i in range(len(passages))]
    edge_case_dir = write_corpus(
        tmp_path,
        documents=pa.table({"doc_id": range(len(texts)), "text": texts}),
        benchmark=pa.table({"item_id": item_ids, "text": passages}),
    )
    for data_dir in (tiny, edge_case_dir):
        expected = run_sql_definition(
            "benchmark_contamination",
            **{
                name: read_arrow_table(data_dir, name)
                for name in ("documents", "benchmark")
            },
        )
        assert any(expected["contaminated"].to_pylist())
        assert_same_rows(benchmark_contamination(spark, data_dir), expected)


def test_sharded_benchmark_gives_same_results(spark):
    benchmark = items(spark, "a b c", "c d", "e", "b", "x y z", "z a")
    docs = with_conflicting_columns(
        rows(
            spark,
            [(1, "A b-c d e q x y z"), (1, "q"), (None, "e"), (None, "e"), (2, None)],
        ),
        "hits",
    )
    unsharded_df, sharded_df = (
        find_contamination(docs, benchmark, part_bytes=size) for size in (1_000, 20)
    )
    assert "Exchange" not in get_physical_plan(unsharded_df)
    assert sorted(
        map(str, sharded_df.select(*unsharded_df.columns).collect())
    ) == sorted(map(str, unsharded_df.collect()))
    first_row = unsharded_df.first()
    assert (
        [tuple(span) for span in first_row.hits],
        first_row.n_hit,
        first_row.key,
    ) == ([(0, 4), (6, 8)], 8, "mine")
    assert first_row.item_ids == ["10", "11", "12", "13", "9"]


def test_long_item_match_requires_ten_words_within_one_document(spark):
    words = random_text(1, 30).split()
    docs = with_conflicting_columns(
        make_documents(spark, map(" ".join, [words[:9], words[9:18], words[5:15]])),
        "contaminated",
    )
    clean_df = drop_contaminated(docs, items(spark, " ".join(words)))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs.where("doc_id < 2")
    )


def test_empty_tables(spark):
    assert (
        find_contamination(make_documents(spark, []), items(spark, "a")).collect() == []
    )
    assert drop_contaminated(
        make_documents(spark, EDGE_CASE_TEXTS), items(spark)
    ).count() == len(EDGE_CASE_TEXTS)

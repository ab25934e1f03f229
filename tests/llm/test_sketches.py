"""Tests for bottom-k sketches: construction, exact merging, and estimation error bounds."""

from __future__ import annotations

import pytest
import xxhash
from pyspark.sql.functions import col, lit, nullif

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    shingles,
    with_conflicting_columns,
)
from tests.support import collect_as_dict
from tillwise.llm.sketches import (
    estimate_containment,
    estimate_distinct_shingles,
    merge,
    merge_sketches_by_group,
    estimate_jaccard,
    sketch,
    to_hex,
)


def reference_sketch(*texts: str | None, k: int = 128) -> list[int]:
    digests = {
        xxhash.xxh64_digest(shingle.encode(), 42)
        for text in texts
        for shingle in shingles(text, 5)
    }
    return sorted(int.from_bytes(digest, "big", signed=True) for digest in digests)[:k]


def compare_sketches(spark, text_pairs, k: int = 128):
    sketches_df = spark.createDataFrame(text_pairs, "a string, b string").select(
        sketch("a", k).alias("a"), sketch("b", k).alias("b")
    )
    return sketches_df.select(
        estimate_jaccard("a", "b", k),
        estimate_containment("a", "b", k),
        estimate_distinct_shingles("a", k),
        merge("a", "b", k),
    ).collect()


def test_sketch_contains_smallest_distinct_hashes(spark):
    texts = [*EDGE_CASE_TEXTS, "again " * 999, "again " * 999, random_text(1, 200_000)]
    sketches_df = with_conflicting_columns(
        make_documents(spark, texts), "sketch"
    ).withColumn("sketch", sketch())
    for row in sketches_df.withColumn("hex", to_hex("sketch")).collect():
        assert row.sketch == reference_sketch(row.text)
        assert row.hex == "".join(f"{value % 2**64:016x}" for value in row.sketch)
    assert make_documents(spark, []).select(sketch()).collect() == []


def test_estimates_are_exact_for_small_sets(spark):
    text_pairs = [
        ("a b c d e f g", "b c d e f g h i"),
        (None, ""),
        ("", "a"),
        ("a", "b"),
    ]
    assert [row[:3] for row in compare_sketches(spark, text_pairs)] == [
        (2 / 5, 2 / 3, 3),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_estimates_are_within_error_bounds_for_large_sets(spark):
    words = random_text(1, 20_000).split()
    text_pairs = [
        (" ".join(words[:6_000]), " ".join(words[start : start + 9_000]))
        for start in range(0, 8_000, 1_000)
    ]
    for (text_a, text_b), (jaccard, containment, cardinality, merged) in zip(
        text_pairs, compare_sketches(spark, text_pairs, k=512)
    ):
        a = set(shingles(text_a, 5))
        b = set(shingles(text_b, 5))
        assert (jaccard, containment) == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a)), abs=0.08
        )
        assert cardinality == pytest.approx(
            len(a), rel=0.14
        ) and merged == reference_sketch(text_a, text_b, k=512)


def test_merged_group_sketch_matches_sketch_of_union(spark):
    texts = [random_text(seed % 20, 100) for seed in range(30)] + EDGE_CASE_TEXTS
    sketches_df = make_documents(spark, texts).select(
        nullif(col("doc_id") % 2, lit(0)).alias("source"), sketch().alias("sketch")
    )
    assert collect_as_dict(
        merge_sketches_by_group(sketches_df, "source"), "source", "sketch"
    ) == {None: reference_sketch(*texts[::2]), 1: reference_sketch(*texts[1::2])}

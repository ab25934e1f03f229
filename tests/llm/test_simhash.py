"""Tests that SimHash fingerprints and near-duplicate groups match brute-force reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    rows,
    shingles,
    read_arrow_table,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, collect_sorted_rows
from tillwise.llm.components import connected_components
from tillwise.llm.gray_index import GrayIndex, gray_rank
from tillwise.llm.queries import near_duplicates
from tillwise.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    simhash,
)


def reference_simhash(text: str | None) -> int:
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 4)],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(
    fingerprints: dict, max_distance: int = 4
) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_fingerprints(seed: int, size: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < size:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 5, 32]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1]) == 1).all()


@pytest.mark.parametrize(("size", "distance"), [(2, 4), (333, 0), (500, 4), (512, 7)])
def test_gray_index_groups_match_brute_force(size, distance):
    fingerprints = make_clustered_fingerprints(size, size)
    index = GrayIndex(
        np.array(fingerprints, np.uint64), np.zeros(len(fingerprints), int)
    )
    by_position = dict(enumerate(index.fingerprints.tolist()))
    assert dict(enumerate(index.groups(distance))) == reference_components(
        by_position, find_pairs_within_distance(by_position, distance)
    )


def test_groups_dense_cluster_without_enumerating_pairs():
    fingerprints = np.arange(2**16, dtype=np.uint64) * 2**20
    assert not GrayIndex(fingerprints, np.zeros(len(fingerprints), int)).groups(4).any()


def test_splitting_buckets_preserves_connected_components(spark):
    fingerprints = (
        np.array(make_clustered_fingerprints(1, 300), np.uint64).view(np.int64).tolist()
    )
    edges = build_fingerprint_edges(
        spark.createDataFrame(list(zip(fingerprints)), "fingerprint long"), cell_rows=12
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_distance(dict(zip(fingerprints, fingerprints)))
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7_000, 7_000),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = collect_as_dict(
        connected_components(
            spark.createDataFrame(edges + edges[:5], "a long, b long")
        ),
        "node",
        "root",
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_simhash_matches_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e", random_text(1, 300_000)]
    actual = collect_as_dict(
        make_documents(spark, texts).withColumn("print", simhash()), "doc_id", "print"
    )
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == list(
        map(reference_simhash, texts)
    )


def test_near_duplicates_query_matches_brute_force(spark, small):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_arrow_table(small, "documents").to_pylist()
    }
    groups = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    assert collect_sorted_rows(near_duplicates(spark, small)) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = random_text(1, 3_000)
    short_text = random_text(2, 50)
    records = [
        (5, long_text),
        (3, long_text.upper() + " more"),
        (None, long_text),
        (7, short_text),
        (7, short_text),
        (7, "own"),
        (9, None),
        (8, " "),
        (None, "x"),
    ]
    docs = with_conflicting_columns(
        rows(spark, records), "fingerprint", "least", "stays"
    )
    expected_records = [records[i] for i in (1, 3, 5, 7, 8)]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == list(
        dict.fromkeys(
            row for row in collect_sorted_rows(docs) if row[:2] in expected_records
        )
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []

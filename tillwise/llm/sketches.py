"""Bottom-k sketches, which approximate a text's shingle set by its smallest hashes.

A sketch is an ascending array of at most ``k`` longs. A sketch with fewer than ``k`` holds the full
set, and estimates from such sketches are exact. Otherwise the standard error is at most about
``1 / sqrt(k)``. Sketches that are used together must have the same ``k`` and shingle length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    get,
    least,
    lit,
    lower,
    lpad,
    pmod,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwise.llm.batches import to_list_array, map_texts, lengths_to_offsets
from tillwise.llm.words import shingle_hashes, split_on_whitespace

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
# Each group is pre-aggregated in this many salt buckets to spread skewed groups across tasks.
MERGE_SALT_BUCKETS = 1_024


def sketch(
    text: Column | str = "text",
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Compute the sketch of the full text, splitting on ASCII whitespace and lowercasing only A-Z.

    A short text forms a single shingle. Null text or text with no words has an empty sketch.
    """

    def compute_sketches(texts: pa.LargeStringArray) -> pa.ListArray:
        hashes, shingle_counts = shingle_hashes(
            split_on_whitespace(texts), shingle_words
        )
        bounds = pairwise(lengths_to_offsets(shingle_counts).tolist())
        sketches = [
            _bottom_k(hashes[start:end].view(np.int64), k) for start, end in bounds
        ]
        return to_list_array(
            np.concatenate(sketches), np.array([len(values) for values in sketches])
        )

    return map_texts(compute_sketches, "array<long>", text)


def merge(first: Column | str, second: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches. The result is identical to sketching the union of their shingle sets."""
    return F.slice(sort_array(array_union(first, second)), 1, k)


def merge_sketches_by_group(df: DataFrame, by: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Group by column ``by``, such as a source, and merge each group's sketches into one ``sketch``.

    Null keys form their own group, and null sketches are treated as empty. Each task holds one batch at a time.
    """

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = np.empty(0, np.int64)
        for batch in batches:
            group_key = batch[by][:1]
            merged = _bottom_k(np.concatenate([merged, batch["sketch"].flatten()]), k)
        yield pa.record_batch(
            {by: group_key, "sketch": to_list_array(merged, np.array([len(merged)]))}
        )

    sketches = df.select(by, "sketch")
    salted = sketches.distinct().groupBy(
        by, pmod(xxhash64("sketch"), lit(MERGE_SALT_BUCKETS))
    )
    return (
        salted.applyInArrow(merge_batches, sketches.schema)
        .groupBy(by)
        .applyInArrow(merge_batches, sketches.schema)
    )


def estimate_jaccard(
    first: Column | str, second: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Return 1 if both are empty."""
    intersection_size = size(array_intersect(first, second))
    threshold = _common_hash_threshold(first, second, k)
    union_size = (
        _count_up_to(first, threshold)
        + _count_up_to(second, threshold)
        - intersection_size
    )
    return when(size(first) + size(second) == 0, 1.0).otherwise(
        try_divide(intersection_size, union_size)
    )


def estimate_containment(
    part: Column | str, whole: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``part`` that also occur in ``whole``. Return 1 if ``part`` is empty.

    Return null if ``whole`` is so much larger that its sketch's hash range covers none of the hashes in ``part``.
    """
    sample_size = _count_up_to(part, _common_hash_threshold(part, whole, k))
    return when(size(part) == 0, 1.0).otherwise(
        try_divide(size(array_intersect(part, whole)), sample_size)
    )


def estimate_distinct_shingles(hashes: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count from the fraction of the hash space spanned by the k smallest hashes."""
    hash_space_fraction = get(hashes, k - 1) / 2.0**64 + 0.5
    return coalesce(
        try_divide(lit(k - 1), hash_space_fraction), size(hashes).cast("double")
    )


def to_hex(hashes: Column | str) -> Column:
    """Serialize a sketch as 16 hex digits per hash, for data stores without array support."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _bottom_k(hashes: np.ndarray, k: int) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [
            sorted_hashes[:1],
            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]][: k - 1],
        ]
    )


def _common_hash_threshold(first: Column | str, second: Column | str, k: int) -> Column:
    """Return the hash value up to which both sketches contain every hash in their sets."""
    return least(get(first, k - 1), get(second, k - 1), lit(2**63 - 1))


def _count_up_to(hashes: Column | str, threshold: Column) -> Column:
    return size(F.filter(hashes, lambda value: value <= threshold))

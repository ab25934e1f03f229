"""Detect evaluation benchmark passages in training documents to prevent test set leakage."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    get,
    isnotnull,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    broadcast_with_code,
    to_struct_array,
)
from tillwise.llm.corpus import (
    row_key,
    unique_column_name,
    with_struct_fields,
    with_row_struct,
)
from tillwise.llm.words import Vocabulary, Words, split_on_non_alnum
from tillwise.llm.wu_manber import WuManber
from tillwise.operators.execution import union_all

WINDOW_WORDS = 10
# Maximum bytes of benchmark text per broadcast. The index takes about ten times as much memory.
PART_BYTES = 8 * 2**20

_MATCHES_SCHEMA = (
    "n_words long, hits array<struct<first: long, last: long>>, item_ids array<string>"
)
_NO_WORD_ID = -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Search the documents for any ``window`` consecutive words of a benchmark item (``item_id``, ``text``).

    A shorter item is treated as a single window. Matching ignores ASCII case, punctuation and whitespace.
    Adds ``n_words``, ``hits`` (matched word spans, zero-based and inclusive), ``n_hit`` (the number
    of matched words), ``item_ids`` (sorted as strings) and ``contaminated``.
    Items without words never match, items with a null id match but are omitted from ``item_ids``,
    and ids are deduplicated.

    The search does not shuffle the documents. A benchmark larger than ``part_bytes`` is split into
    parts that each take one scan, and the results are joined on ``doc_id`` and text.
    """
    first, *rest = (
        _search(part, window) for part in _split_benchmark(benchmark, part_bytes)
    )
    matches = with_struct_fields(docs, first)
    if rest:
        matches = _merge_matches(
            matches,
            union_all(
                with_struct_fields(docs.select("doc_id", "text"), search)
                for search in rest
            ),
        )
    n_hit = aggregate(
        "hits",
        lit(0).cast("long"),
        lambda acc, span: acc + span["last"] - span["first"] + 1,
    )
    return matches.withColumns({"n_hit": n_hit, "contaminated": size("hits") > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    return (
        find_contamination(with_row_struct(docs), benchmark, window)
        .where(~col("contaminated"))
        .select("row.*")
    )


class WindowIndex:
    """Search index over the distinct word windows of a benchmark, mapping each to the items that contain it."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        words = split_on_non_alnum(
            items["text"].cast(pa.large_string()).combine_chunks()
        )
        self.vocabulary = Vocabulary(words.values.unique())
        word_ids, item_starts = self._number(words)

        widths = np.minimum(words.counts, window)
        n_windows = words.counts - widths + (widths > 0)
        starts, lengths = concat_ranges(item_starts[:-1], n_windows).astype(
            np.int32
        ), np.repeat(widths, n_windows)
        pattern_ids = _assign_pattern_ids(word_ids, starts, lengths)
        pattern_order = np.argsort(pattern_ids)
        self.holders = np.repeat(np.arange(len(items), dtype=np.int32), n_windows)[
            pattern_order
        ]
        self.holder_offsets = lengths_to_offsets(np.bincount(pattern_ids))
        distinct_windows = pattern_order[self.holder_offsets[:-1]]
        starts, self.lengths = starts[distinct_windows], lengths[distinct_windows]

        # Bucket short items into separate tables so they do not reduce the Wu-Manber shifts for all other patterns.
        buckets = np.where(
            self.lengths == window, -1, np.log2(self.lengths).astype(int)
        )
        ids_by_bucket = [
            np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)
        ]
        self.searches = [
            (ids, WuManber(word_ids, starts[ids], self.lengths[ids]))
            for ids in ids_by_bucket
        ]

    def search(self, texts: pa.LargeStringArray) -> pa.StructArray:
        """Return the word count, matched word spans and matching item ids for each text."""
        words = split_on_non_alnum(texts)
        word_ids, text_starts = self._number(words)
        matches = [
            (pos, ids[idx])
            for ids, matcher in self.searches
            for pos, idx in matcher.find(word_ids)
        ]
        positions, pattern_ids = np.concatenate(
            [np.empty((2, 0), np.int64), *matches], axis=1
        )

        opened, closed = (
            np.bincount(pos, minlength=len(word_ids))
            for pos in (positions, positions + self.lengths[pattern_ids])
        )
        starts, ends = (
            np.flatnonzero(np.diff(np.cumsum(opened - closed) > 0, prepend=False))
            .reshape(-1, 2)
            .T
        )
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        spans = to_struct_array(
            first=starts - text_starts[text_indices],
            last=ends - 1 - text_starts[text_indices],
        )

        order = np.argsort(positions)
        bounds = np.searchsorted(positions[order], text_starts).tolist()
        item_ids = [
            self._items(pattern_ids[order[low:high]]) if high > low else []
            for low, high in pairwise(bounds)
        ]
        return to_struct_array(
            n_words=words.counts,
            hits=to_list_array(spans, np.bincount(text_indices, minlength=len(texts))),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
        )

    def _number(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return word ids and text start offsets, with a separator after each text so matches cannot span texts."""
        offsets = lengths_to_offsets(words.counts)
        return np.insert(
            self.vocabulary.find(words.values), offsets[1:], _NO_WORD_ID
        ), offsets + np.arange(len(offsets))

    def _items(self, pattern_ids: np.ndarray) -> list[str]:
        pattern_ids = np.unique(pattern_ids)
        starts = self.holder_offsets[pattern_ids]
        item_indices = np.unique(
            self.holders[
                concat_ranges(starts, self.holder_offsets[pattern_ids + 1] - starts)
            ]
        )
        return sorted(set(self.item_ids.take(item_indices).drop_null().to_pylist()))


def _assign_pattern_ids(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign a zero-based id to each distinct window, refining the ids one word position at a time."""
    pattern_ids = np.zeros(len(starts), np.int64)
    for offset in range(lengths.max(initial=0)):
        ids_at_offset = np.where(
            offset < lengths, word_ids.take(starts + offset, mode="clip"), _NO_WORD_ID
        )
        pattern_ids = np.unique(
            (pattern_ids << 32) + ids_at_offset, return_inverse=True
        )[1]
    return pattern_ids


def _split_benchmark(
    benchmark: DataFrame, part_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively split the benchmark by hash until each part fits in ``part_bytes`` or is a single item."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .where(isnotnull("text"))
        .distinct()
    )
    n_rows, n_bytes = items.agg(
        count("*"), F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    if n_rows <= 1 or n_bytes <= part_bytes:
        if n_rows or not depth:
            yield items
        return
    in_first_half = xxhash64(lit(depth), "item_id", "text") < 0
    for condition in (in_first_half, ~in_first_half):
        yield from _split_benchmark(items.where(condition), part_bytes, depth + 1)


def _search(items: DataFrame, window: int) -> Column:
    index = broadcast_with_code(
        items.sparkSession, WindowIndex(items.toArrow(), window)
    )
    return map_texts(lambda texts: index.value.search(texts), _MATCHES_SCHEMA)


def _merge_matches(matches: DataFrame, extra_matches: DataFrame) -> DataFrame:
    """Merge the matches from the remaining benchmark parts into those from the first part."""
    key_col = unique_column_name(matches, "key")
    extra_col = unique_column_name(matches, "more")
    collected = struct(
        *(flatten(collect_set(name)).alias(name) for name in ("hits", "item_ids"))
    )
    extra_by_key = (
        extra_matches.where(size("hits") > 0)
        .groupBy(row_key().alias(key_col))
        .agg(collected.alias(extra_col))
    )

    def sorted_union(name: str) -> Column:
        return sort_array(array_union(name, coalesce(col(extra_col)[name], array())))

    def merge_span(spans: Column, span: Column) -> Column:
        previous = get(spans, size(spans) - 1)
        extended = array_append(
            F.slice(spans, 1, size(spans) - 1), previous.withField("last", span["last"])
        )
        when_mergeable = when(span["last"] <= previous["last"], spans).when(
            span["first"] <= previous["last"] + 1, extended
        )
        return when_mergeable.otherwise(array_append(spans, span))

    merged = {
        "hits": aggregate(sorted_union("hits"), F.slice("hits", 1, 0), merge_span),
        "item_ids": sorted_union("item_ids"),
    }
    return (
        matches.withColumn(key_col, row_key())
        .join(extra_by_key, key_col, "left")
        .withColumns(merged)
        .drop(key_col, extra_col)
    )

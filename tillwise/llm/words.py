"""Word tokenization, shingle hashing, word counts and vocabulary lookup."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2, octet_length

from tillwise.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    iter_text_slices,
    from_utf8_buffers,
    to_utf8_buffers,
)
from tillwise.llm.hashing import hash_spans

# Longer words are never broadcast, so limiting the word count also limits the broadcast size in bytes.
MAX_SHARED_WORD_BYTES = 64

_ASCII_NON_ALNUM = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_TO_LOWER = bytes.maketrans(_UPPER, _LOWER)
_TO_LOWER_ALNUM = bytes.maketrans(
    _UPPER + _ASCII_NON_ALNUM, _LOWER + b" " * len(_ASCII_NON_ALNUM)
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as a flat array of words and a word count per text."""

    values: pa.LargeStringArray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def where(self, mask: np.ndarray) -> Words:
        """Filter the words by a boolean mask and recompute the per-text counts."""
        return Words(
            self.values.filter(mask),
            np.diff(lengths_to_offsets(mask)[lengths_to_offsets(self.counts)]),
        )


Splitter = Callable[[pa.LargeStringArray], Words]


def split_on_whitespace(texts: pa.LargeStringArray) -> Words:
    """Split on ASCII whitespace, lowercasing ASCII letters only."""
    return _split_words(texts, _TO_LOWER)


def split_on_non_alnum(texts: pa.LargeStringArray) -> Words:
    """Split into runs of ASCII alphanumerics and non-ASCII characters, lowercasing ASCII letters only."""
    return _split_words(texts, _TO_LOWER_ALNUM)


def shingle_hashes(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of each space-joined shingle, and the shingle count per text.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    empty, separator = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(words.values, empty, separator)
    )
    widths = np.minimum(words.counts, shingle_size)
    shingle_counts = words.counts - widths + (widths > 0)
    starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], shingle_counts)
    return (
        hash_spans(
            data,
            offsets[starts],
            offsets[starts + np.repeat(widths, shingle_counts)] - 1,
        ),
        shingle_counts,
    )


class Vocabulary:
    """A list of distinct words with vectorized lookup."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words.cast(pa.large_string())
        hashes = _hash_words(self.words)
        self._order = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._order]

    def __len__(self) -> int:
        return len(self.words)

    def find(self, words: pa.LargeStringArray) -> np.ndarray:
        """Return each word's index, or -1 if absent. A small vocabulary is rehashed per call, which is faster."""
        if len(self) <= len(words) // 2:
            return pc.index_in(words, self.words).fill_null(-1).to_numpy()
        encoded = words.dictionary_encode()
        hashes = _hash_words(encoded.dictionary)
        # Search in ascending hash order for cache locality.
        sort_order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.int32)
        indices[sort_order] = self._order.take(
            np.searchsorted(self._hashes, hashes[sort_order]), mode="clip"
        )
        is_match = pc.equal(self.words.take(indices), encoded.dictionary).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, indices, -1)[encoded.indices.to_numpy()]


def count_words(
    docs: DataFrame, splitter: Splitter, min_in_batch: int = 1
) -> DataFrame:
    """Return each ``word`` with its ``count``, pre-aggregating each batch before the shuffle.

    Each batch drops words that occur fewer than ``min_in_batch`` times in it. Values above 1
    therefore undercount, and should only be used to choose which words to cache.
    """

    def count_batch(texts: pa.Array) -> pa.RecordBatch:
        partial_counts = pa.concat_arrays(
            [splitter(chunk).values.value_counts() for chunk in iter_text_slices(texts)]
        )
        words = partial_counts.field("values").dictionary_encode()
        counts = np.bincount(
            words.indices.to_numpy(), partial_counts.field("counts").to_numpy()
        ).astype(np.int64)
        word_counts = pa.record_batch(
            {"word": words.dictionary.cast(pa.string()), "count": counts}
        )
        return word_counts.filter(counts >= min_in_batch)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (count_batch(batch["text"]) for batch in batches)
        release_memory()

    batch_counts = docs.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    return batch_counts.groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent(word_counts: DataFrame, limit: int) -> DataFrame:
    """Filter the output of `count_words` by the lowest count threshold that leaves at most ``limit`` rows.

    The threshold comes from a histogram of at most a thousand buckets, which avoids sorting the words.
    """
    short_words = word_counts.where(octet_length("word") <= MAX_SHARED_WORD_BYTES)
    bucket = floor(log2("count") * 16)
    total_words = 0
    for bucket_id, num_words in sorted(
        short_words.groupBy(bucket).count().collect(), reverse=True
    ):
        total_words += num_words
        if total_words > limit:
            return short_words.where(bucket > bucket_id)
    return short_words


def _split_words(texts: pa.LargeStringArray, translation_table: bytes) -> Words:
    data, offsets = to_utf8_buffers(texts)
    word_lists = pc.ascii_split_whitespace(
        from_utf8_buffers(data.translate(translation_table), offsets)
    )
    words = Words(word_lists.flatten(), word_lists.value_lengths().to_numpy())
    return words.where(pc.binary_length(words.values).to_numpy() > 0)


def _hash_words(words: pa.LargeStringArray) -> np.ndarray:
    data, offsets = to_utf8_buffers(words)
    return hash_spans(data, offsets[:-1], offsets[1:])

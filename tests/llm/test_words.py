"""Tests for text slicing, tokenization, hashing and word counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    random_text,
    shingles,
    to_string_array,
)
from tests.support import collect_as_dict
from tillwise.llm.batches import SLICE_SIZE, iter_text_slices
from tillwise.llm.hashing import hash_spans
from tillwise.llm.words import (
    Vocabulary,
    count_words,
    most_frequent,
    split_on_non_alnum,
    shingle_hashes,
    split_on_whitespace,
)

TEXTS_STRATEGY = st.lists(
    st.text(" \t\n\r\x0b\x1c\x00aZ9_-É😀 ", max_size=30), max_size=6
)


def test_hash_spans_matches_xxhash_across_lengths():
    data = random.Random(0).randbytes(1_000)
    starts = np.tile(np.arange(60), 300)
    ends = starts + np.repeat(np.arange(300), 60)
    expected = [
        xxhash.xxh64_intdigest(data[start:end], 42) for start, end in zip(starts, ends)
    ]
    assert hash_spans(data, starts, ends).tolist() == expected


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tokenizers_and_shingle_hashes_match_reference(texts):
    for tokenize, pattern in (
        (split_on_whitespace, r"[^\x20\x09-\x0D]+"),
        (split_on_non_alnum, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words = tokenize(to_string_array(texts))
        expected = [re.findall(pattern, ascii_lower(text)) for text in texts]
        assert (words.values.to_pylist(), words.counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )
    hashes, _ = shingle_hashes(split_on_whitespace(to_string_array(texts)), 3)
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(shingle.encode(), 42)
        for text in texts
        for shingle in shingles(text, 3)
    ]


def test_slices_respect_size_limits_without_splitting_texts():
    texts = ["a" * 300_000] * 8 + [None, "b" * 3 * SLICE_SIZE] + [""] * 10_000
    slices = [
        text_slice.to_pylist() for text_slice in iter_text_slices(pa.array(texts))
    ]
    assert sum(slices, []) == [text or "" for text in texts]
    assert all(
        len(text_slice) <= 4_096 and sum(map(len, text_slice[:-1])) <= SLICE_SIZE
        for text_slice in slices
    )


def test_invalid_utf8_bytes_are_replaced():
    # The second value is deliberately invalid UTF-8.
    (text_slice,) = iter_text_slices(
        pa.array([b"ok", b"a\xe2\x96 \xff"]).view(pa.string())
    )
    assert text_slice.to_pylist() == ["ok", "a�� �"]


def test_vocabulary_lookup_is_consistent_across_batch_sizes():
    vocabulary = Vocabulary(pa.array(["b", "", "é", "a"]))
    for repeats in (0, 1, 10):
        assert (
            vocabulary.find(to_string_array(["a", "c", ""] * repeats)).tolist()
            == [3, -1, 1] * repeats
        )


def test_word_counts_are_exact_and_most_frequent_respects_limit(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 500, 100),
        "often " * 90 + "x" * 65,
        "x" * 65,
    ]
    counts_df = count_words(make_documents(spark, texts), split_on_whitespace)
    assert collect_as_dict(counts_df, "word", "count") == Counter(
        word for text in texts for word in shingles(text, 1)
    )
    assert collect_as_dict(most_frequent(counts_df, 1), "word", "count") == {
        "often": 90
    }

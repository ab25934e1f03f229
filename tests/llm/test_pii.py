"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    rows,
    read_arrow_table,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillwise.llm.boosting import fit_trees
from tillwise.llm.pii import detect_pii, redact_pii, train_pii_detector
from tillwise.llm.pii_examples import generate_synthetic_examples
from tillwise.llm.queries import personal_data


def luhn_sum(digits: str) -> int:
    return sum(
        int(product_digit)
        for i, digit in enumerate(digits[::-1])
        for product_digit in str(int(digit) * (1 + i % 2))
    )


def find_strict_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find strict-format PII spans using reference regexes and validators, ordered by start offset."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19
            and luhn_sum(digits) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return train_pii_detector(
        generate_synthetic_examples(
            make_documents(
                spark, [random_text(seed, 20) for seed in range(50)] + EDGE_CASE_TEXTS
            )
        )
    )


def test_boosted_trees_learn_feature_interactions():
    features = np.random.default_rng(0).random((4_000, 4))
    labels = (features[:, 0] > 0.5) != (features[:, 1] > 0.3)
    trees = fit_trees(features[:3_000], labels[:3_000])
    assert ((trees.margins(features[3_000:]) > 0) == labels[3_000:]).mean() > 0.95


def test_strict_spans_match_reference_regexes(detector):
    rng = random.Random(0)
    fragments = [
        *"@@..+- ()_é😀",
        "a",
        "x" * 33,
        "0",
        "00",
        "1",
        "255",
        "256",
        "0000",
        "4242",
        "+1",
        "a@b.c",
        "1.2.3",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(4_000)]
    expected = list(map(find_strict_pii_spans, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert [
        [span[:3] for span in spans if span[3] is None]
        for spans in detector.spans(to_string_array(texts))
    ] == expected


@pytest.mark.parametrize(
    ("before", "kind", "value"),
    [
        ("reach me under ", "email", "nobody[at]example[dot]com"),
        ("the client was ", "ip", "2001:db8:85a3:1:2:8a2e:370:7334"),
        ("paid with ", "card", "4242.4242.4242.4242"),
        ("or try ", "phone", "(415) 555-0132"),
        ("Phone: ", "phone", "4155550132"),
        ("send it to ", "iban", "DE89 3704 0044 0532 0130 00"),
        ("born there, ", "national_id", "219-59-9999"),
        ("we used ", "secret", "AKIA" + "MADEUP7FORTEST4X"),
        ("log in with password=", "secret", "0f3c9ab17de2486b5c"),
    ],
)
def test_classifier_detects_pii_missed_by_strict_rules(detector, before, kind, value):
    ((span,),) = detector.spans(to_string_array([f"{before}{value} and so on"]))
    assert (
        span[:3] == (kind, len(before), len(before) + len(value))
        and 0.5 <= span[3] <= 1
    )


@pytest.mark.parametrize(
    "text",
    [
        "on 2024-03-15 at 12:30:45, from 1998-2004",
        "order 7730418265 came to 1 250 000 in all",
        "fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
        "ISBN 978-3-16-148410-1, version 2.0",
        "Donaudampfschifffahrtsgesellschaft and read_config_values2",
    ],
)
def test_no_false_positives_on_pii_like_text(detector, text):
    assert detector.spans(to_string_array([text])) == [[]]


def test_detects_card_number_immediately_after_phone_number(detector):
    (spans,) = detector.spans(
        to_string_array(["see +1 (208) 555-0177 4242424242424242 there"])
    )
    assert [span[:3] for span in spans] == [("phone", 4, 21), ("card", 22, 38)]


def test_scans_long_repetitive_text_in_linear_time(detector):
    start_time = time.process_time()
    texts = [
        fragment * (200_000 // len(fragment)) + " a@b.co 1.2.3.4"
        for fragment in ("a", "1", "1 ", "a.", "a@", "+1(", ":")
    ]
    assert all(
        [span[0] for span in spans[-2:]] == ["email", "ip"]
        for spans in detector.spans(to_string_array(texts))
    )
    assert time.process_time() - start_time < 20


def test_redaction_preserves_non_pii_data(spark, detector):
    records = [
        (1, "😀 a@b.co, 1.2.3.4@c.de."),
        (None, None),
        (None, None),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    docs = with_conflicting_columns(rows(spark, records), "spans")
    redacted_df = redact_pii(docs, detector)
    assert "Exchange" not in get_physical_plan(redacted_df)
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        docs.replace(records[0][1], "😀 [EMAIL], [EMAIL].")
    )
    assert [len(row.spans) for row in detect_pii(docs, detector).collect()] == [3] + [
        0
    ] * (len(records) - 1)
    assert detect_pii(make_documents(spark, []), detector).collect() == []


def test_pii_query_reports_strict_spans_and_ignores_plain_prose(spark, small):
    texts_by_id = dict(
        zip(
            *read_arrow_table(small, "documents")
            .select(["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    for row in personal_data(spark, small).collect():
        text = texts_by_id.pop(row.doc_id)
        strict_spans = [
            ":".join(map(str, span)) for span in find_strict_pii_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in strict_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert set(strict_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]|AKIA", text) or not row.spans
    assert not texts_by_id

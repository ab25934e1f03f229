"""Detect and redact PII: email and IP addresses, phone, card and account numbers, and secrets.

High-confidence matches are always reported. Low-confidence generators produce many more candidates,
which are scored by boosted trees on format and context, then filtered by a calibrated threshold per kind.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when, xxhash64

from tillwise.llm.batches import map_texts, iter_text_slices
from tillwise.llm.boosting import BoostedTrees, fit_trees
from tillwise.llm.calibration import Calibration, calibrate
from tillwise.llm.pii_candidates import (
    HIGH_CONFIDENCE_GENERATORS,
    PII_KINDS,
    LOW_CONFIDENCE_GENERATORS,
    CandidateGenerator,
    Span,
    extract_features,
)

MAX_CANDIDATES = 100_000
TARGET_PRECISION = 0.98

_CANDIDATE_BATCH_SIZE = 4_096
_LABELLED_SCHEMA = "value string, features array<double>, label boolean"
_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("probability", pa.float64()),
        ]
    )
)

# A span and its probability, which is None for high-confidence matches.
Finding = tuple[str, int, int, float | None]


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree classifier with margin-to-probability calibration and a probability threshold per PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def spans(self, texts: pa.LargeStringArray) -> list[list[Finding]]:
        """Return each text's high-confidence spans and non-overlapping accepted candidates, sorted by position."""
        high_confidence = [{} for _ in range(len(texts))]
        accepted = [{} for _ in range(len(texts))]
        for row, _, span in _generate_candidates(texts, HIGH_CONFIDENCE_GENERATORS):
            high_confidence[row][span] = None
        candidates = (
            candidate
            for candidate in _generate_candidates(texts, LOW_CONFIDENCE_GENERATORS)
            if candidate[2] not in high_confidence[candidate[0]]
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            margins = self.trees.margins(
                np.array(
                    [extract_features(text, span) for _, text, span in batch], float
                )
            )
            for (row, _, span), probability in zip(
                batch, self.calibration.probability(margins).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[row][span] = probability
        return [_resolve_overlaps(*spans) for spans in zip(high_confidence, accepted)]


def train_pii_detector(
    examples: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    precision: float = TARGET_PRECISION,
) -> PiiDetector:
    """Train a detector on texts fully labelled with ``spans`` (``kind``, ``start``, ``end``).

    See `generate_synthetic_examples` for suitable input. The trees are fitted on two thirds of a
    deterministic sample of at most ``max_candidates`` candidates. The held-out third is used for
    calibration and to set each kind's threshold to the lowest probability, at least 0.5, that reaches
    ``precision``. Null ``spans`` are treated as empty. Raises ValueError if the examples yield fewer
    than three candidates in total.
    """
    candidates = examples.select("text", "spans").mapInArrow(
        _label_candidates, _LABELLED_SCHEMA
    )
    sample = (
        candidates.orderBy(xxhash64("value", "features"), "label")
        .limit(max_candidates)
        .drop("value")
        .toArrow()
    )
    if len(sample) < 3:
        raise ValueError("The examples hold too few candidates to learn from")
    features, labels = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1),
        sample["label"].to_numpy(),
    )
    holdout_size = len(features) // 3
    trees = fit_trees(features[holdout_size:], labels[holdout_size:])

    features, labels = features[:holdout_size], labels[:holdout_size]
    calibration = calibrate(trees.margins(features), labels)
    probabilities = calibration.probability(trees.margins(features))
    kind_masks = zip(PII_KINDS, features[:, : len(PII_KINDS)].T == 1)
    thresholds = {
        kind: _select_threshold(probabilities[mask], labels[mask], precision)
        for kind, mask in kind_masks
    }
    return PiiDetector(trees, calibration, thresholds)


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` in code points, and ``probability`` of each finding.

    Spans are sorted by start, then kind. High-confidence spans have a null probability and may overlap
    each other; the rest never overlap any span. Empty or null text has no spans. No shuffle is needed.
    """
    return_type = (
        "array<struct<kind: string, start: int, end: int, probability: double>>"
    )
    return docs.withColumn(
        "spans",
        map_texts(
            lambda texts: pa.array(detector.spans(texts), _SPANS_TYPE), return_type
        ),
    )


def redact_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, merging overlaps and preserving nulls."""

    def redact_batch(texts: pa.LargeStringArray) -> pa.StringArray:
        return pa.array(
            map(_redact, texts.to_pylist(), detector.spans(texts)), pa.string()
        )

    return docs.withColumn(
        "text", when(isnotnull("text"), map_texts(redact_batch, "string"))
    )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield candidates with their features, labelled by whether they exactly match a ground-truth span."""
    for batch in batches:
        span_lists = iter(batch["spans"].to_pylist())
        for texts in iter_text_slices(batch["text"]):
            true_spans = [
                set(map(itemgetter(*Span._fields), spans or ()))
                for spans in islice(span_lists, len(texts))
            ]
            if candidates := list(
                dict.fromkeys(_generate_candidates(texts, LOW_CONFIDENCE_GENERATORS))
            ):
                values = [text[span.start : span.end] for _, text, span in candidates]
                features = [
                    list(map(float, extract_features(text, span)))
                    for _, text, span in candidates
                ]
                labels = [span in true_spans[row] for row, _, span in candidates]
                yield pa.record_batch(
                    {"value": values, "features": features, "label": labels}
                )


def _generate_candidates(
    texts: pa.LargeStringArray, generators: Sequence[CandidateGenerator]
) -> Iterator[tuple[int, str, Span]]:
    """Yield the row index, text and span of every match from each generator."""
    for generator in generators:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, generator.trigger)
        ).to_pylist():
            text = texts[row].as_py()
            yield from ((row, text, span) for span in generator.spans(text))


def _resolve_overlaps(
    high_confidence: dict[Span, None], accepted: dict[Span, float]
) -> list[Finding]:
    """Keep high-confidence spans, then non-overlapping accepted ones, longest first to avoid leaving digits exposed."""
    selected = dict(high_confidence)
    covered = bytearray(
        max((span.end for span in (*high_confidence, *accepted)), default=0)
    )
    for span in [
        *high_confidence,
        *sorted(
            accepted, key=lambda span: (span.start - span.end, -accepted[span], span)
        ),
    ]:
        if span in high_confidence or not any(covered[span.start : span.end]):
            selected[span] = accepted.get(span)
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return [
        (*span, selected[span])
        for span in sorted(
            selected, key=lambda span: (span.start, PII_KINDS.index(span.kind))
        )
    ]


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    thresholds = [0.5, *np.unique(probabilities[probabilities > 0.5]).tolist()]
    labels_by_threshold = (
        (threshold, labels[probabilities >= threshold]) for threshold in thresholds
    )
    return next(
        (
            threshold
            for threshold, accepted in labels_by_threshold
            if accepted.sum() >= precision * len(accepted)
        ),
        1.0,
    )


def _redact(text: str, spans: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

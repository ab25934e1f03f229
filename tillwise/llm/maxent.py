"""A maximum-entropy next-symbol model with hashed features and a class-factored softmax.

Each symbol is predicted by two softmaxes of equal size: its class, then its index within the class.
A feature combines a softmax id with some preceding symbols. It is hashed to one weight row holding
a weight per outcome, so each prediction reads only one short row per feature type.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillwise.llm.batches import concat_ranges

# Lookback offsets for each feature type: bigram, trigram, and skip-bigrams with gaps of one and two.
CONTEXT_OFFSETS = ((1,), (1, 2), (2,), (3,))
LEARNING_RATE = 0.4
# Weight rows start with this update count, which damps their first steps.
INITIAL_UPDATE_COUNT = 20

_MINIBATCH_SIZE = 2_048
_HASH_MULTIPLIER = 0x9E3779B1


class PredictionBatch(NamedTuple):
    """Each prediction's weight rows by feature type, softmax id (0 to predict the class, else 1 + class) and outcome."""

    rows: np.ndarray
    subjects: np.ndarray
    outcomes: np.ndarray

    def take(self, indices: np.ndarray | slice) -> PredictionBatch:
        rows = (
            self.rows[:, indices]
            if isinstance(indices, slice)
            else self.rows.take(indices, axis=1)
        )
        return PredictionBatch(
            rows.astype(np.intp), self.subjects[indices], self.outcomes[indices]
        )


@dataclass(frozen=True)
class MaxEnt:
    """Model state: unigram weights per softmax, hashed weight rows, and an update count per row."""

    unigram: np.ndarray
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, hash_bits: int) -> MaxEnt:
        """Initialize a unigram-only model from a square matrix of symbol frequencies with one row per class."""
        unigram = np.log(
            np.maximum(np.vstack([frequencies.sum(axis=1), frequencies]), 1e-9)
        )
        num_rows = len(CONTEXT_OFFSETS) << hash_bits
        return cls(
            (unigram - unigram.max(axis=1, keepdims=True)).astype(np.float32),
            np.zeros((num_rows, len(frequencies)), np.float32),
            np.full(num_rows, INITIAL_UPDATE_COUNT, np.float64),
        )

    def choices(self, symbols: np.ndarray, lengths: np.ndarray) -> PredictionBatch:
        """Build the batch for sequences of the given lengths: all class predictions, then all within-class ones."""
        width = self.weights.shape[1]
        hash_bits = (len(self.weights) // len(CONTEXT_OFFSETS)).bit_length() - 1
        classes, indices_in_class = np.divmod(symbols.astype(np.uint32), width)
        softmax_ids = np.stack([np.zeros_like(classes), classes + 1])
        position = concat_ranges(np.zeros_like(lengths), lengths)
        lagged = {
            lag: np.where(position < lag, width**2, np.roll(symbols, lag))
            for lag in set().union(*CONTEXT_OFFSETS)
        }
        rows = np.empty((len(CONTEXT_OFFSETS), softmax_ids.size), np.int32)
        for feature_type, context in enumerate(CONTEXT_OFFSETS):
            history = np.zeros(len(symbols), np.uint32)
            for lag in context:
                history = history * (width**2 + 1) + lagged[lag].astype(np.uint32)
            hashes = (history * (width + 1) + softmax_ids) * _HASH_MULTIPLIER
            rows[feature_type] = (hashes >> 32 - hash_bits).ravel() + (
                feature_type << hash_bits
            )
        return PredictionBatch(
            rows, softmax_ids.ravel(), np.concatenate([classes, indices_in_class])
        )

    def log10_probabilities(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each symbol given the preceding symbols in its sequence."""
        predictions = self.choices(symbols, lengths)
        probabilities = np.empty(len(predictions.outcomes), np.float32)
        for start in range(0, len(probabilities), _MINIBATCH_SIZE):
            batch = predictions.take(slice(start, start + _MINIBATCH_SIZE))
            scores, totals = self._odds(batch)
            probabilities[start : start + _MINIBATCH_SIZE] = (
                scores[np.arange(len(scores)), batch.outcomes] / totals
            )
        return np.log10(probabilities, dtype=np.float64).reshape(2, -1).sum(axis=0)

    def learn(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Run one epoch of gradient ascent on the log-likelihood, in place, using shuffled minibatches.

        A row's step decays with the square root of its update count and never exceeds its mean minibatch gradient.
        """
        predictions = self.choices(symbols, lengths)
        index_range = np.arange(_MINIBATCH_SIZE, dtype=np.int16)
        shuffled = np.random.default_rng(0).permutation(len(predictions.outcomes))
        last_index_by_row = np.empty(len(self.uses), index_range.dtype)
        for start in range(0, len(shuffled), _MINIBATCH_SIZE):
            batch = predictions.take(shuffled[start : start + _MINIBATCH_SIZE])
            errors, totals = self._odds(batch)
            indices = index_range[: len(errors)]
            errors[indices, batch.outcomes] -= totals
            for rows in batch.rows:
                last_index_by_row.put(rows, indices)
                last_indices = last_index_by_row.take(rows)
                repeats = np.bincount(last_indices).take(last_indices)
                self.uses.put(rows, update_counts := self.uses.take(rows) + repeats)
                steps = (
                    np.minimum(LEARNING_RATE / np.sqrt(update_counts), 1 / repeats)
                    / -totals
                )
                _scatter_add(
                    self.weights,
                    rows,
                    np.einsum("ij,i->ij", errors, steps.astype(np.float32)),
                    last_indices != indices,
                )

    def _odds(self, batch: PredictionBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each prediction's unnormalized outcome probabilities and their sum."""
        logits = self.unigram.take(batch.subjects, axis=0)
        for rows in batch.rows:
            logits += self.weights.take(rows, axis=0)
        scores = np.exp(logits.clip(-40, 40, out=logits), out=logits)
        return scores, np.einsum("ij->i", scores)


def _scatter_add(
    weights: np.ndarray,
    rows: np.ndarray,
    deltas: np.ndarray,
    has_later_update: np.ndarray,
) -> None:
    """Add deltas to rows that may repeat. Each row's last delta uses a whole-row write, which is much faster."""
    row_dtype = np.dtype((np.void, weights.strides[0]))
    updated = weights.take(rows, axis=0)
    updated += deltas
    weights.view(row_dtype).put(rows, updated.view(row_dtype))
    # For the remaining deltas, treat each pair of adjacent weights as one complex number to halve the writes.
    remaining = np.flatnonzero(has_later_update)
    pairs = weights.view(np.complex64)
    width = pairs.shape[1]
    targets = np.repeat(rows.take(remaining) * width, width)
    targets += np.tile(np.arange(width), len(remaining))
    np.add.at(
        pairs.ravel(),
        targets,
        deltas.take(remaining, axis=0).view(np.complex64).ravel(),
    )

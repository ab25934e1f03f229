"""Exact token counting without materializing the tokens.

Texts are split into short chunks that run through the model's `Transducer` in parallel. This gives
each chunk a map from its possible start states to an end state and an emitted token count. A
parallel scan then composes each text's maps in a logarithmic number of steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.batches import (
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    broadcast_with_code,
)
from tillwise.llm.piece_model import PieceModel, to_code_points
from tillwise.llm.transducer import PADDING, START_STATE, Transducer

CHUNK_LENGTH = 128
# Number of preceding characters used for the initial guess of a chunk's start state.
LOOKBACK = 16


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens``, the length of the full text's BPE encoding, excluding BOS and EOS tokens.

    Empty or null text has zero tokens. No shuffle is needed, and the broadcast size is bounded by the model.
    """
    counter = broadcast_with_code(docs.sparkSession, TokenCounter(model))
    return docs.withColumn(
        "n_tokens", map_texts(lambda texts: counter.value.count(texts), "long")
    )


class TokenCounter:
    """Counts the tokens of a batch of texts."""

    def __init__(self, model: PieceModel, chunk_length: int = CHUNK_LENGTH) -> None:
        self.model = model
        self.transducer = Transducer(model)
        self.chunk_length = chunk_length

    def count(self, texts: pa.LargeStringArray) -> pa.Array:
        code_points, lengths = to_code_points(self.model.normalize(texts))
        chunk_offsets = lengths_to_offsets(lengths // self.chunk_length + 1)
        padded = np.full(chunk_offsets[-1] * self.chunk_length, PADDING, np.int32)
        padded[concat_ranges(chunk_offsets[:-1] * self.chunk_length, lengths)] = (
            code_points
        )
        is_continuation = np.ones(chunk_offsets[-1] + 1, bool)
        is_continuation[chunk_offsets] = False

        self.transducer.prepare()
        successors, counts = self._state_maps(
            padded.reshape(-1, self.chunk_length).T.copy(), is_continuation
        )
        return pa.array(_suffix_scan(successors, counts)[chunk_offsets[:-1]])

    def _state_maps(
        self, columns: np.ndarray, is_continuation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the chunks' state maps and return each entry's successor in the next chunk (or -1) and token count.

        Entry n is for chunk n and its guessed start state. Whenever a chunk can end in a state that the
        next chunk has no entry for, one is added, until none are missing. The state is added for all
        chunks with the same guess, so a long run of one character needs only a few passes.
        """
        chunk_ids = np.arange(columns.shape[1])
        lookback_states, _ = self.transducer.run(
            np.full(len(chunk_ids), START_STATE), columns[-LOOKBACK:]
        )
        guesses = np.where(
            is_continuation[:-1], np.roll(lookback_states, 1), START_STATE
        )
        entries = chunk_ids << 32 | guesses
        end_states, counts = self.transducer.run(guesses, columns)
        guess_order = np.argsort(guesses)
        while True:
            next_chunks = (entries >> 32) + 1
            required_entries = next_chunks << 32 | end_states
            order = np.argsort(entries)
            successors = order.take(
                np.searchsorted(entries, required_entries, sorter=order), mode="clip"
            )
            missing = is_continuation[next_chunks] & (
                entries[successors] != required_entries
            )
            if not missing.any():
                return np.where(is_continuation[next_chunks], successors, -1), counts
            guess, state = np.divmod(
                np.unique(guesses[next_chunks[missing]] << 32 | end_states[missing]),
                2**32,
            )
            start, end = (
                np.searchsorted(guesses, guess, side, guess_order)
                for side in ("left", "right")
            )
            new_entries = np.setdiff1d(
                guess_order[concat_ranges(start, end - start)] << 32
                | np.repeat(state, end - start),
                entries,
            )
            new_end_states, new_counts = self.transducer.run(
                new_entries % 2**32, columns[:, new_entries >> 32]
            )
            entries, end_states, counts = np.hstack(
                [
                    [entries, end_states, counts],
                    [new_entries, new_end_states, new_counts],
                ]
            )


def _suffix_scan(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts from each entry to the end of its text. Pointer jumping doubles the chunks covered per step."""
    while len(unfinished := np.flatnonzero(successors >= 0)):
        counts[unfinished] += counts[successors[unfinished]]
        successors[unfinished] = successors[successors[unfinished]]
    return counts

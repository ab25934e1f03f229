"""Wu-Manber multi-pattern matching over sequences of word ids.

A window the length of the shortest pattern slides over the text. Its suffix block (the last few
words) determines how far it can shift without skipping a match. Only when the shift is zero are
patterns looked up by that block, filtered by their prefix block, and verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MAX_BLOCK = 3
# The text is scanned in chunks of this many words. One vectorized step advances every chunk's window.
CHUNK_LENGTH = 256

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HIGH_32_MASK = 0xFFFFFFFF00000000


class WuManber:
    """Matcher for the patterns ``symbols[start:start + length]``. Similar pattern lengths allow longer shifts."""

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.symbols = symbols
        self.starts = starts
        self.lengths = lengths
        self.window = int(lengths.min())
        self.block = min(MAX_BLOCK, (self.window + 1) // 2)

        max_shift = self.window - self.block + 1
        self.table_bits = max(16, (16 * len(starts)).bit_length())
        self.shifts = np.full(
            2**self.table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(symbols, starts - shift)] = shift

        keys = self._bucket_keys(symbols, starts)
        self.bucketed = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.bucketed]

    def find(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (start positions, pattern ids)."""
        positions = self.stops(text)
        keys = self._bucket_keys(text, positions)
        cursors = np.searchsorted(self.keys, keys)
        bucket_ends = np.searchsorted(self.keys, keys, "right")
        while (is_active := cursors < bucket_ends).any():
            positions = positions[is_active]
            cursors = cursors[is_active]
            bucket_ends = bucket_ends[is_active]
            pattern_ids = self.bucketed[cursors]
            is_match = self._compare(text, positions, pattern_ids)
            yield positions[is_match], pattern_ids[is_match]
            cursors += 1

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows, those with a shift of zero."""
        num_windows = len(text) - self.window + 1
        positions = np.arange(0, max(num_windows, 0), CHUNK_LENGTH)
        chunk_ends = np.minimum(positions + CHUNK_LENGTH, num_windows)
        candidates = [positions[:0]]
        while len(positions):
            shifts = self.shifts[self._slots(text, positions)]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            in_bounds = positions < chunk_ends
            positions = positions[in_bounds]
            chunk_ends = chunk_ends[in_bounds]
        return np.concatenate(candidates)

    def _compare(
        self, text: np.ndarray, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        starts = self.starts[pattern_ids]
        lengths = self.lengths[pattern_ids]
        is_match = positions + lengths <= len(text)
        for offset in range(lengths.max()):
            symbols_equal = text.take(
                positions + offset, mode="clip"
            ) == self.symbols.take(starts + offset, mode="clip")
            is_match &= symbols_equal | (offset >= lengths)
        return is_match

    def _slots(self, symbols: np.ndarray, window_starts: np.ndarray) -> np.ndarray:
        return self._hash_blocks(symbols, window_starts + self.window - self.block) >> (
            64 - self.table_bits
        )

    def _bucket_keys(
        self, symbols: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        """Pack the suffix hash into the high 32 bits and the prefix hash, which orders each bucket, into the low 32."""
        suffix_hashes = self._hash_blocks(
            symbols, window_starts + self.window - self.block
        )
        return (
            suffix_hashes & _HIGH_32_MASK
            | self._hash_blocks(symbols, window_starts) >> 32
        )

    def _hash_blocks(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.block):
            hashes = (
                hashes + symbols[starts + offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return hashes

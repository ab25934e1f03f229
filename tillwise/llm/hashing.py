"""Vectorized XXH64 for short byte strings, several times faster than hashing them one at a time."""

from __future__ import annotations

import numpy as np
import xxhash

# Use the same seed as Spark's xxhash64 so the hashes match.
SEED = 42
# The five primes of the XXH64 specification.
P1 = 0x9E3779B185EBCA87
P2 = 0xC2B2AE3D27D4EB4F
P3 = 0x165667B19E3779F9
P4 = 0x85EBCA77C2B2AE63
P5 = 0x27D4EB2F165667C5

_STRIPE_BYTES = 32
# Equal-length strings are hashed as a batch if they are shorter than _LONG and there are at least _FEW of them.
_LONG, _FEW = 255, 48
_SPANS_PER_BATCH = 2**18


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of ``data[start:end]`` for each span."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPANS_PER_BATCH):
        batch = slice(batch_start, batch_start + _SPANS_PER_BATCH)
        lengths = np.minimum(ends[batch] - starts[batch], _LONG).astype(np.uint8)
        spans_by_length = np.split(
            batch_start + np.argsort(lengths, kind="stable"),
            np.cumsum(np.bincount(lengths)),
        )
        for length, spans in enumerate(spans_by_length):
            if length < _LONG and len(spans) >= _FEW:
                hashes[spans] = _hash_fixed_length(data, starts[spans], length)
            elif len(spans):
                bounds = zip(starts[spans].tolist(), ends[spans].tolist())
                hashes[spans] = [
                    xxhash.xxh64_intdigest(data[start:end], SEED)
                    for start, end in bounds
                ]
    return hashes


def _hash_fixed_length(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    def read_uint(offset: int, width: int) -> np.ndarray:
        strided_view = np.ndarray(
            len(data) - offset - width + 1, f"<u{width}", data, offset, (1,)
        )
        return strided_view[starts].astype(np.uint64, copy=False)

    stripes_end = length - length % _STRIPE_BYTES
    if stripes_end:
        lanes = [(SEED + initial) % 2**64 for initial in (P1 + P2, P2, 0, -P1)]
        for stripe_start in range(0, stripes_end, _STRIPE_BYTES):
            lanes = [
                _mix(lane, read_uint(stripe_start + 8 * i, 8))
                for i, lane in enumerate(lanes)
            ]
        state = sum(
            _rotate_left(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18))
        )
        for lane in lanes:
            state = (state ^ _mix(0, lane)) * P1 + P4
    else:
        state = np.full(len(starts), SEED + P5, np.uint64)
    state += length
    for offset in range(stripes_end, length - 7, 8):
        state = _rotate_left(state ^ _mix(0, read_uint(offset, 8)), 27) * P1 + P4
    if length % 8 >= 4:
        state = (
            _rotate_left(state ^ read_uint(length - length % 8, 4) * P1, 23) * P2 + P3
        )
    for offset in range(length - length % 4, length):
        state = _rotate_left(state ^ read_uint(offset, 1) * P5, 11) * P1
    state = (state ^ state >> 33) * P2
    state = (state ^ state >> 29) * P3
    return state ^ state >> 32


def _mix(lane: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    return _rotate_left(lane + values * P2, 31) * P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)

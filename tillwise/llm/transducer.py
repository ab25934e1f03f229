"""A BPE model compiled to a deterministic transducer that reads characters and emits token counts.

A sequence of pieces is the BPE encoding of its text if and only if no merge would have joined the
end of one piece to the start of the next. Valid encodings therefore form a regular language, and the
transducer is built by subset construction: a state holds the last piece of the text read so far and
every partial piece that could still replace it. A transition emits the change in token count,
which is negative when a character completes a piece that replaces several others.

Few of the possible states occur in practice, so transitions are compiled lazily.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from tillwise.llm.piece_model import PieceModel

START_STATE = 0
# Padding sentinel: leaves the state unchanged and emits nothing.
PADDING = 0x110000
# To bound memory, the transition cache is cleared between batches once it exceeds this size.
MAX_TRANSITIONS = 600_000

_CHARACTER_BITS = 21
_TABLE_BITS = 22
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# A partial piece: the prefix read so far, a bitmask of candidate pieces (indexed from the first piece
# with that prefix), and the token count before it minus the token count of the whole text so far.
Opening = tuple[str, int, int]
State = tuple[str, tuple[Opening, ...]]


class Transducer:
    """A lazily compiled transducer for a BPE model."""

    def __init__(self, model: PieceModel) -> None:
        if not model.is_bpe:
            raise ValueError("Only a BPE model can be compiled to a transducer")
        sorted_pieces = sorted(model.pieces)
        self.tails = {text: piece.tails for text, piece in model.pieces.items()}
        self.heads = np.zeros(
            (max(map(len, sorted_pieces)), len(sorted_pieces)), np.int32
        )
        # Maps each prefix to the index of the first matching piece and the number of matching pieces.
        self.spans: dict[str, tuple[int, int]] = {}
        # Maps (left part, next character) to the (rank, right part) of each merge.
        self.merges: dict[tuple[str, str], list[tuple[int, str]]] = defaultdict(list)
        for index, text in enumerate(sorted_pieces):
            piece = model.pieces[text]
            self.heads[: len(text), index] = piece.heads
            for length in range(1, len(text) + 1):
                start, count = self.spans.get(text[:length], (index, 0))
                self.spans[text[:length]] = start, count + 1
            if piece.right_length:
                left = text[: -piece.right_length]
                right = text[-piece.right_length :]
                self.merges[left, right[0]].append((piece.rank, right))
        self._robbed: dict[tuple[int, str], int] = {}
        self._moves: dict[int, int] = {}

    def prepare(self) -> None:
        """Initialize or reset the caches as needed before a batch. This may invalidate earlier state ids."""
        if not 0 < len(self._moves) <= MAX_TRANSITIONS:
            self._moves = {}
            self._states: list[State] = [("", ())]
            self._numbers = {self._states[START_STATE]: START_STATE}
            # Cache of recently used transitions, indexed by key hash for vectorized lookups.
            self._table = np.full((2**_TABLE_BITS, 2), -1)

    def run(
        self, states: np.ndarray, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each column of ``characters`` from its start state and return the end states and emitted counts."""
        emitted = np.zeros(len(states), np.int64)
        for row in characters:
            keys = states << _CHARACTER_BITS | row
            slots = (keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - _TABLE_BITS).view(
                np.int64
            )
            entries = self._table.take(slots, axis=0)
            misses = np.flatnonzero(entries[:, 0] != keys)
            if len(misses):
                entries[misses] = [
                    (key, self._move(key)) for key in keys[misses].tolist()
                ]
                self._table[slots[misses]] = entries[misses]
            states = entries[:, 1] >> 16
            emitted += entries[:, 1].astype(np.int16)
        return states, emitted

    def _move(self, key: int) -> int:
        """Return the transition for a (state, character) key, with the next state id packed above a 16-bit count."""
        if key not in self._moves:
            state_id, code_point = divmod(key, 2**_CHARACTER_BITS)
            state = self._states[state_id]
            state, emitted = (
                (state, 0)
                if code_point == PADDING
                else self._compile(state, chr(code_point))
            )
            state_id = self._numbers.setdefault(state, len(self._states))
            if state_id == len(self._states):
                self._states.append(state)
            self._moves[key] = state_id << 16 | emitted % 2**16
        return self._moves[key]

    def _compile(self, state: State, character: str) -> tuple[State, int]:
        if character not in self.tails:
            return self._states[START_STATE], len(character.encode())
        last, partials = state
        extended = [(character, self._followers(last, character), 0)]
        for prefix, mask, delta in partials:
            if span := self.spans.get(prefix + character):
                extended.append(
                    (
                        prefix + character,
                        mask >> span[0] - self.spans[prefix][0] & (1 << span[1]) - 1,
                        delta,
                    )
                )
        # A piece sorts first among those it is a prefix of, and exactly one candidate is a valid complete piece here.
        [(last, emitted)] = [
            (prefix, delta + 1)
            for prefix, mask, delta in extended
            if mask & 1 and prefix in self.tails
        ]
        next_partials = (
            (prefix, mask - (prefix == last), delta - emitted)
            for prefix, mask, delta in extended
        )
        return (
            last,
            tuple(partial for partial in next_partials if partial[1]),
        ), emitted

    def _followers(self, last: str, character: str) -> int:
        """Return a bitmask of the pieces that start with ``character`` and can follow the piece ``last``."""
        mask = (1 << self.spans[character][1]) - 1
        for length, suffix_merge_rank in enumerate(self.tails.get(last, ()), 1):
            for merge in (
                self.merges.get((last[-length:], character), ())
                if suffix_merge_rank
                else ()
            ):
                if merge[0] < suffix_merge_rank:
                    mask &= ~self._robbed_by(merge)
        return mask

    def _robbed_by(self, merge: tuple[int, str]) -> int:
        """Return a bitmask of pieces whose prefix ``merge`` would consume first. The leftmost merge wins rank ties."""
        if merge not in self._robbed:
            rank, right = merge
            start, count = self.spans[right]
            blocked = np.packbits(
                self.heads[len(right) - 1, start : start + count] >= rank,
                bitorder="little",
            )
            self._robbed[merge] = (
                int.from_bytes(blocked.tobytes(), "little")
                << start - self.spans[right[0]][0]
            )
        return self._robbed[merge]

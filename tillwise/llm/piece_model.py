"""Parse SentencePiece model files and derive BPE merge metadata from their pieces."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import to_utf8_buffers

DEFAULT_MODEL = "piece_bpe_32k.model"
NO_MERGE_RANK = 2**31 - 1
SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _TRIM_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


class Piece(NamedTuple):
    """A piece the encoder can emit, with its merge history for BPE models.

    Merges with a lower ``rank`` apply first. The final merge appends a right part of ``right_length``
    characters. ``heads[n - 1]`` is the rank of the merge that consumes the n-character prefix,
    0 if that prefix never forms a part, and `NO_MERGE_RANK` for the whole piece. ``tails`` is the
    equivalent for suffixes.
    """

    id: int
    score: float
    rank: int = 0
    right_length: int = 0
    heads: tuple[int, ...] = ()
    tails: tuple[int, ...] = ()


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram model. Keys of ``pieces`` use plain spaces; ``surfaces`` holds the decoded bytes of each id."""

    is_bpe: bool
    adds_space: bool
    pieces: Mapping[str, Piece]
    surfaces: tuple[bytes, ...]
    unknown_id: int
    first_byte_id: int

    def normalize(self, texts: pa.LargeStringArray) -> pa.LargeStringArray:
        """Replace `SPACE_MARK` with a space and, if ``adds_space`` is set, prepend a space to non-empty texts."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if not self.adds_space:
            return texts
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )


def to_code_points(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    utf32_bytes = to_utf8_buffers(texts)[0].decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<i4"), pc.utf8_length(texts).to_numpy()


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory.

    The model must use identity normalization and byte fallback, as is usual for language models.
    """
    return _parse_model(
        Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
    )


@lru_cache(maxsize=4)
def _parse_model(file: bytes) -> PieceModel:
    sections = list(_fields(file))
    entries = [dict(_fields(value)) for number, value in sections if number == _PIECE]
    trainer, normalizer = (
        dict(_fields(dict(sections).get(number, b"")))
        for number in (_TRAINER, _NORMALIZER)
    )
    texts = [entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
    kinds = [entry.get(_KIND, _NORMAL) for entry in entries]
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    unsupported = {
        "a type other than BPE or unigram": model_type not in (_UNIGRAM, _BPE),
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "normalization rules": normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_TRIM_SPACES, True),
        "unusual marks for spaces": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, True),
        "user-defined or unused pieces": set(kinds)
        - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if reasons := [reason for reason, present in unsupported.items() if present]:
        raise ValueError(f"Cannot use a model with {', '.join(reasons)}")

    scores = [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
    pieces = {
        texts[i]: Piece(i, scores[i]) for i, kind in enumerate(kinds) if kind == _NORMAL
    }
    special_surfaces = {
        _CONTROL: b"",
        _UNKNOWN: trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
    }
    surfaces = (
        (
            bytes.fromhex(text[3:5])
            if kind == _BYTE
            else special_surfaces.get(kind, text.encode())
        )
        for text, kind in zip(texts, kinds)
    )
    return PieceModel(
        is_bpe=model_type == _BPE,
        adds_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
        pieces=dict(_with_merge_history(pieces)) if model_type == _BPE else pieces,
        surfaces=tuple(surfaces),
        unknown_id=kinds.index(_UNKNOWN),
        first_byte_id=kinds.index(_BYTE),
    )


def _with_merge_history(pieces: Mapping[str, Piece]) -> Iterator[tuple[str, Piece]]:
    """Yield the pieces reachable by BPE merges, annotated with their prefix and suffix merge ranks."""
    sorted_scores = sorted({piece.score for piece in pieces.values()}, reverse=True)
    rank_by_score = {score: rank for rank, score in enumerate(sorted_scores, 1)}
    ranks = {text: rank_by_score[piece.score] for text, piece in pieces.items()}
    for text, piece in pieces.items():
        parts, prefix_ranks, suffix_ranks, history, right_length = (
            list(text),
            [0] * len(text),
            [0] * len(text),
            [],
            0,
        )
        while merges := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            rank, index = min(merges)
            prefix_ranks[len(parts[0]) - 1] = suffix_ranks[len(parts[-1]) - 1] = rank
            history.append(rank)
            right_length = len(parts[index + 1])
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        if len(parts) > 1:
            continue
        if history != sorted(history) or not all(
            character in pieces for character in text
        ):
            raise ValueError(
                f"The piece {text!r} is not built from earlier pieces, as BPE training would"
            )
        prefix_ranks[-1] = suffix_ranks[-1] = NO_MERGE_RANK
        yield text, Piece(
            piece.id,
            piece.score,
            ranks[text],
            right_length,
            tuple(prefix_ranks),
            tuple(suffix_ranks),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield number, message[offset : offset + size]
            offset += size

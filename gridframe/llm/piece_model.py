"""A SentencePiece BPE model with an exact backtracking encoder.

Repeatedly merging the highest-scoring pair splits a word into the unique sequence of pieces in which every adjacent
pair is compatible: running BPE on their concatenation returns the same two pieces. That sequence can be found by a
left-to-right search that tries the longest piece first, without running BPE on the whole word.
"""

import re
import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np

# Enum values for the piece types and the model type, as stored in the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"
MEMO_ENTRIES = 340_000
MAX_CACHED_WORD_LENGTH = 64

_WORD = re.compile(" +[^ ]*|[^ ]+")
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def _parse_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size


class _BoundedCache(dict):
    """A memoisation cache that evicts its newest entries when full, since frequent keys tend to appear early."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= MEMO_ENTRIES:
            for _ in range(MEMO_ENTRIES // 4):
                self.popitem()
        if len(key) <= MAX_CACHED_WORD_LENGTH:
            self[key] = value
        return value


class PieceModel:
    """A tokenizer parsed from a model file. Rejects models that normalise text or whose pieces span words."""

    def __init__(self, content: bytes):
        fields = list(_parse_proto_fields(content))
        entries = [
            dict(_parse_proto_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(_parse_proto_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        self._names = [entry[1].decode().replace(SPACE_MARK, " ") for entry in entries]
        self._types = np.array([entry.get(3, NORMAL) for entry in entries])
        self._ids = {
            self._names[token_id]: int(token_id)
            for token_id in np.flatnonzero(self._types == NORMAL)
        }
        self._scores = {
            piece: struct.unpack("<f", entries[token_id].get(2, bytes(4)))[0]
            for piece, token_id in self._ids.items()
        }
        self._byte_ids = {
            int(self._names[token_id][1:-1], 16): int(token_id)
            for token_id in np.flatnonzero(self._types == BYTE)
        }
        self._unknown_id = trainer_spec.get(40, 0)
        self._unknown_text = trainer_spec.get(44, " ⁇ ".encode())
        self._prefix = " " if normalizer_spec.get(3, True) else ""
        self.size = len(entries)
        self.end_id = trainer_spec.get(42, 2)

        if trainer_spec.get(3) != BPE_MODEL_TYPE or not set(self._types) <= {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "only merge-type models without user-defined or unused pieces are supported"
            )
        if (
            normalizer_spec.get(2)
            or normalizer_spec.get(4, True)
            or not normalizer_spec.get(5, True)
        ):
            raise ValueError(
                "only models that leave characters and white space as they are are supported"
            )
        if any(" " in piece.lstrip(" ") for piece in self._ids):
            raise ValueError(
                "only models whose pieces stay within one word are supported"
            )

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a `.model` file from the driver's local filesystem."""
        return cls(Path(path).read_bytes())

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids, without BOS or EOS tokens."""
        words = (
            _WORD.findall(self._prefix + text.replace(SPACE_MARK, " ")) if text else ()
        )
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        ids = np.where((ids >= 0) & (ids < self.size), ids, self._unknown_id)
        surfaces = self._surfaces[ids]
        is_control = self._types[ids] == CONTROL
        if is_control.all():
            return ""
        if self._types[ids[first_idx := is_control.argmin()]] == NORMAL:
            surfaces[first_idx] = surfaces[first_idx].removeprefix(
                self._prefix.encode()
            )
        segments = np.split(surfaces, np.flatnonzero(is_control))
        text = "".join(
            b"".join(segment.tolist()).decode(errors="surrogateescape")
            for segment in segments
        )
        return _INVALID_BYTE.sub("�", text)

    def merge(self, word: str) -> list[str]:
        """Tokenize a word with standard BPE: merge the highest-scoring pair (leftmost on ties) until none remains."""
        pieces, scores = list(word), self._scores
        while True:
            best_score, best_pos = -np.inf, None
            for pos in range(len(pieces) - 1):
                if (
                    score := scores.get(pieces[pos] + pieces[pos + 1], best_score)
                ) > best_score:
                    best_score, best_pos = score, pos
            if best_pos is None:
                return pieces
            pieces[best_pos : best_pos + 2] = [pieces[best_pos] + pieces[best_pos + 1]]

    def split(self, word: str) -> list[str]:
        """Tokenize a word in linear time, matching `merge`. Each out-of-vocabulary character becomes its own piece."""
        longest_matches = list(word)
        word_length = len(word)
        for last_pos, piece in self._matcher.iter(word):
            longest_matches[last_pos + 1 - len(piece)] = piece
        compatible = self._compatible
        longest_prefix = self._shorter
        failed_bitset = bytearray(word_length // 8 + 1)
        pieces = []
        prev_piece = ""
        pos = 0
        piece = longest_matches[0]
        while True:
            end = pos + len(piece)
            if (
                compatible[prev_piece, piece]
                and not failed_bitset[end >> 3] >> (end & 7) & 1
            ):
                pieces.append(piece)
                if end == word_length:
                    return pieces
                prev_piece = piece
                pos = end
                piece = longest_matches[end]
            elif end - pos > 1:
                piece = longest_prefix[piece]
            else:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                prev_piece = pieces[-1] if pieces else ""
                pos = pos - len(piece)

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        matcher = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                matcher.add_word(piece, piece)
        matcher.make_automaton()
        return matcher

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """A map from each piece to its longest proper prefix in the vocabulary, falling back to its first character."""
        return {
            piece: next(
                (
                    piece[:size]
                    for size in range(len(piece) - 1, 1, -1)
                    if piece[:size] in self._ids
                ),
                piece[0],
            )
            for piece in self._ids
        }

    @cached_property
    def _compatible(self) -> _BoundedCache:
        """A cache of whether one piece can follow another. The empty string marks the start of a word."""
        return _BoundedCache(
            lambda pair: self.merge("".join(pair)) == [piece for piece in pair if piece]
        )

    @cached_property
    def _words(self) -> _BoundedCache:
        encode_piece = _BoundedCache(
            lambda piece: np.array(self._ids_of(piece), "<i4").tobytes()
        ).__getitem__
        return _BoundedCache(lambda word: b"".join(map(encode_piece, self.split(word))))

    def _ids_of(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        if not self._byte_ids:
            raise ValueError(
                f"the model has neither a piece nor byte fallback for {piece!r}"
            )
        return [
            self._byte_ids[byte] for byte in piece.replace(" ", SPACE_MARK).encode()
        ]

    @cached_property
    def _surfaces(self) -> np.ndarray:
        surfaces = np.array([piece.encode() for piece in self._names], object)
        surfaces[self._types == CONTROL] = b""
        surfaces[self._unknown_id] = self._unknown_text
        for byte, token_id in self._byte_ids.items():
            surfaces[token_id] = bytes([byte])
        return surfaces

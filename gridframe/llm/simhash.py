"""SimHash fingerprints of normalised lines, split into blocks used as join keys, with exact edit similarity checks.

Fingerprints whose Hamming distance is less than their block count match on at least one block. If every 4-gram
contributed to every bit, one typo would flip bits in all blocks. An edit changes only adjacent 4-grams, so each block
is a majority vote over stretches (runs of consecutive 4-grams), and an edit affects only the few blocks whose stretches
it overlaps. Each 4-gram is hashed to one block, and a stretch starts at the block's minimum hash. Lines wrap around.

Longer lines allow more 4-grams per block, making blocks more selective. At the last level a block has one stretch in
each half of the line, so a shared phrase alone cannot cause a match. Blocks change level at staggered line lengths,
so the collision probability changes gradually and lines of different lengths can still match.
"""

import math
import unicodedata
from fractions import Fraction

import numpy as np
import pyarrow as pa

from gridframe.llm.edit_distance import (
    PREFIX_LENGTH,
    word_upper_bound,
    low_bytes,
    filter_by_lower_bounds,
    prefix_lower_bounds,
    is_within_edit_distance,
)
from gridframe.llm.matching import Matcher
from gridframe.llm.text import ALPHANUMERIC, sizes_to_bounds, mix64, batch_slices

# Per level: the number of 4-grams in each stretch, and the line length in bytes at which all blocks reach that level.
STRETCH_LENGTHS = ((1,), (3,), (5,), (9,), (7, 6))
CUMULATIVE_PERCENTS = (25, 32, 42, 54, 100)
# Multiplier for the hash that assigns each 4-gram a block and a rank within that block.
BLOCK_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_NGRAM_SIZE = 4
_REACH = max(map(max, STRETCH_LENGTHS)) + _NGRAM_SIZE - 2
_ASCII = bytes(range(128))
_NORMALISATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()
# Fingerprinting allocates several arrays of eight bytes per input byte, which should fit in the CPU cache.
_BATCH_BYTES = 2**17
_BLANK_BLOCK = np.uint64(2**64 - 1)
_WORD_LENGTH, _TYPO_RATE = 6, 0.05


def normalise(line: bytes) -> bytes:
    """Apply NFKC and case folding, and collapse each run of ASCII punctuation and whitespace to one space."""
    if not line.isascii():
        line = unicodedata.normalize("NFKC", line.decode(errors="replace")).encode()
        # Case folding the whole line is slow, and most characters are ASCII or already folded.
        non_ascii = line.translate(None, _ASCII).decode()
        for character in set(non_ascii) if non_ascii != non_ascii.casefold() else ():
            if character != character.casefold():
                line = line.replace(character.encode(), character.casefold().encode())
    line = line.translate(_NORMALISATION_TABLE)
    while len(collapsed := line.replace(b"  ", b" ")) < len(line):
        line = collapsed
    return line.strip()


def _prefix_signature(line: str) -> bytes:
    return len(line).to_bytes(4, "little") + low_bytes(line[:PREFIX_LENGTH]).ljust(
        PREFIX_LENGTH
    )


def required_blocks(threshold: float, miss: float) -> int:
    """Return the block count for a false negative rate of `miss` on long lines at the similarity threshold.

    Uses the worse of two edit models: whole-word replacements, or scattered typos in up to 5% of characters. A stretch
    matches in both lines if it starts at their combined minimum-hash 4-gram and contains no edits.
    """

    def match_probability(unedited_probs: np.ndarray) -> float:
        return np.prod(unedited_probs[1:] / (2 - unedited_probs[0]))

    widths = np.array([1, *STRETCH_LENGTHS[-1]]) + _NGRAM_SIZE - 1
    word_counts = 1 + (widths - 2) / _WORD_LENGTH
    p_match = min(
        match_probability(threshold**word_counts),
        match_probability(max(threshold, 1 - _TYPO_RATE) ** widths),
    )
    return 1 if threshold == 1 else math.ceil(math.log(miss) / math.log1p(-p_match))


def _bitwise_majority(votes: list[np.ndarray]) -> np.ndarray:
    """Return the bits set in more than half of the arrays, counting all 64 at once with a bit-sliced counter."""
    num_bits = len(votes).bit_length()
    # Bias the counter so that it overflows when a majority is reached.
    bias = (1 << num_bits) - len(votes) // 2 - 1
    counter = [_BLANK_BLOCK * np.uint64(bias >> bit & 1) for bit in range(num_bits)]
    majority = np.uint64(0)
    for carry in votes:
        for bit in range(num_bits):
            counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
        majority = majority | carry
    return majority


class SimHash(Matcher):
    """Matches lines that share a block and meet the edit similarity threshold. A block with no 4-grams is blank.

    Edit similarity is 1 - edit distance / max length, measured in characters of the normalised lines.
    """

    band_bytes = 5

    def __init__(self, threshold: float, miss: float):
        if not 0 < threshold <= 1 or not 0 < miss < 1:
            raise ValueError("threshold must be in (0, 1] and miss in (0, 1)")
        self.bands = required_blocks(threshold, miss)
        self._tolerance = 1 - Fraction(threshold).limit_denominator()

    def fingerprints(self, lines: list[bytes]) -> list[bytes]:
        """Compute the fingerprint of each normalised line."""
        # Pad each line with enough of its own prefix for the longest stretch to wrap around.
        padded = [
            b"%b %b" % (line, ((line[:_REACH] + b" ") * _REACH)[:_REACH])
            for line in lines
        ]
        sizes = np.array([len(line) for line in padded])
        batches = (
            self._fingerprints(b"".join(padded[rows]), sizes[rows])
            for rows in batch_slices(sizes, _BATCH_BYTES)
        )
        return [fingerprint for batch in batches for fingerprint in batch]

    def steps(self, lengths: np.ndarray) -> np.ndarray:
        """Return each block's level (an index into `STRETCH_LENGTHS`) for each line length."""
        levels = np.interp(
            np.log(lengths),
            np.log(CUMULATIVE_PERCENTS),
            np.arange(len(STRETCH_LENGTHS)),
        )
        return np.add.outer(levels, np.arange(self.bands) / self.bands).astype(np.int8)

    def _least_grams(self, ngrams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum 4-gram per line half and block, packed as rank (high bits) and first offset (low bits)."""
        first_half = (sizes - _REACH) // 2
        block_offsets = (
            np.add.outer(np.arange(len(sizes)), [0, len(sizes)]) * self.bands
        )
        keys = ngrams * BLOCK_HASH_MULTIPLIER
        keys >>= 32
        keys *= self.bands
        block_ids = (keys >> 32).view(np.int64)
        block_ids += np.repeat(
            block_offsets.ravel(),
            np.column_stack([first_half, sizes - first_half]).ravel(),
        )
        keys <<= 32
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys[sizes_to_bounds(sizes)[1:, None] - np.arange(1, _REACH + 1)] = _BLANK_BLOCK
        min_keys = np.full(2 * len(sizes) * self.bands, _BLANK_BLOCK)
        np.minimum.at(min_keys, block_ids, keys)
        return min_keys.reshape(2, -1)

    def _fingerprints(self, data: bytes, sizes: np.ndarray) -> list[bytes]:
        ngrams = np.ndarray(
            len(data), "<u4", data + bytes(_NGRAM_SIZE), strides=(1,)
        ).astype(np.uint64)
        min_by_half = self._least_grams(ngrams, sizes)
        hashes = mix64(ngrams)
        levels = self.steps(sizes - _REACH - 1).ravel()
        blocks = np.full(len(levels), _BLANK_BLOCK, "<u8")
        for level, counts in enumerate(STRETCH_LENGTHS):
            indices = np.flatnonzero(levels == level)
            min_keys = (
                min_by_half[:, indices]
                if len(counts) > 1
                else min_by_half[:, indices].min(axis=0, keepdims=True)
            )
            if (has_ngrams := (min_keys != _BLANK_BLOCK).all(axis=0)).any():
                starts = (min_keys.compress(has_ngrams, axis=1) & 0xFFFFFFFF).view(
                    np.int64
                )
                votes = [
                    hashes[offset:].take(start)
                    for start, count in zip(starts, counts)
                    for offset in range(count)
                ]
                blocks[indices[has_ngrams]] = _bitwise_majority(votes)
        truncated = blocks.view(np.uint8).reshape(-1, 8)[:, : self.band_bytes]
        return truncated.ravel().view(f"V{self.bands * self.band_bytes}").tolist()

    def outline(self, text: bytes) -> bytes:
        """Return the prefix signature used by `plausible`: the line's length and leading characters."""
        return _prefix_signature(self.prepare(text))

    def early_outlines(self, lines: list[bytes]) -> list[bytes | None]:
        """Return prefix signatures for short normalised lines, whose blocks often collide, and None for the rest."""
        return [
            (
                _prefix_signature(line.decode())
                if len(line) <= CUMULATIVE_PERCENTS[-1]
                else None
            )
            for line in lines
        ]

    def plausible(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Filter candidate pairs by the prefix signatures stored after the fingerprints, with no false negatives."""
        lengths = (
            np.ascontiguousarray(sketches[:, -PREFIX_LENGTH - 4 : -PREFIX_LENGTH])
            .view("<i4")
            .ravel()
            .astype(np.int64)
        )
        max_edits = self._allowed(np.maximum(lengths[left], lengths[right]))
        candidates = np.flatnonzero(np.abs(lengths[left] - lengths[right]) <= max_edits)
        return candidates[
            prefix_lower_bounds(
                sketches[:, -PREFIX_LENGTH:],
                lengths,
                left[candidates],
                right[candidates],
            )
            <= max_edits[candidates]
        ]

    def screened(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Filter candidate pairs using vectorised lower bounds on edit distance."""
        rows, inverse = np.unique([left, right], return_inverse=True)
        lines = [low_bytes(self.prepare(text)) for text in texts.take(rows).to_pylist()]
        max_lengths = np.array([len(line) for line in lines], np.int64)[inverse].max(
            axis=0
        )
        return filter_by_lower_bounds(lines, *inverse, self._allowed(max_lengths))

    def prepare(self, text: bytes) -> str:
        """Normalise and decode a line."""
        return normalise(text).decode()

    def evident(self, left: str, right: str) -> bool:
        """Check whether the word-level edit distance upper bound is within the limit, as for most near-duplicates."""
        return word_upper_bound(left, right) <= self._allowed(
            max(len(left), len(right))
        )

    def similar(self, left: str, right: str) -> bool:
        """Check whether the exact edit similarity meets the threshold."""
        return is_within_edit_distance(
            left, right, self._allowed(max(len(left), len(right)))
        )

    def _allowed(self, max_length):
        return max_length * self._tolerance.numerator // self._tolerance.denominator

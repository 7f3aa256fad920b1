"""Vectorized tokenization and hashing of words and lines in a block of texts. All positions are UTF-8 byte offsets."""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash


def byte_mask_table(byte_values: Iterable[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    selected = set(byte_values)
    return bytes(byte in selected for byte in range(256))


NON_SPACE = byte_mask_table(byte for byte in range(256) if not bytes([byte]).isspace())
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = byte_mask_table(
    byte for byte in range(256) if byte > 127 or bytes([byte]).isalnum()
)
LINE_CONTENT = byte_mask_table(byte for byte in range(256) if byte != ord("\n"))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values >> 30
    mixed ^= values
    for factor, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        mixed *= np.uint64(factor)
        mixed ^= mixed >> shift
    return mixed


def text_digests(texts: Iterable[bytes]) -> list[bytes]:
    """Return the 128-bit BLAKE2b digest of each text."""
    return [hashlib.blake2b(text, digest_size=16).digest() for text in texts]


def sizes_to_bounds(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes total at most `max_size`. An oversized element gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_repeated_hashes(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of hashes duplicated within their segment, and the distinct hash count per segment."""
    segment_ids = bounds_to_segment_ids(bounds)
    keys = hashes + segment_ids.astype(np.uint64)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[order[duplicate_idx]] = is_repeated[order[duplicate_idx + 1]] = True
    return is_repeated, np.diff(bounds) - np.bincount(
        segment_ids[order[duplicate_idx]], minlength=len(bounds) - 1
    )


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a rolling hash for each half-open range of `hashes`, based only on its values and their order."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def sliding_windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every `width`-element window within a segment, and bounds grouping windows by segment."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), sizes_to_bounds(counts)


def shingles(
    segment_starts: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return starts, ends and segment bounds of `width`-shingles. A shorter segment has one shingle, none if empty."""
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    starts = concat_ranges(segment_starts, counts)
    return (
        starts,
        starts + np.repeat(np.minimum(sizes, width), counts),
        sizes_to_bounds(counts),
    )


@dataclass(frozen=True)
class TokenSpans:
    """Ordered half-open byte spans in a block. Spans `bounds[i]:bounds[i + 1]` belong to text `i`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token's full content."""
        sizes = self.ends - self.starts
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        hashes = sizes.astype(np.uint64) * np.uint64(_HASH_BASE)
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            content = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ content)
            pending = np.flatnonzero(sizes > offset + 8)
        for token_idx in pending:
            hashes[token_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[token_idx] : self.ends[token_idx]]
            )
        return hashes


class TextBlock:
    """Concatenated texts, each terminated by a newline. Text `i` starts at offset `bounds[i]`."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.data = b"\n".join([*texts, b""])
        self.bounds = sizes_to_bounds([len(text) + 1 for text in texts])

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Build a block from an Arrow string array, treating nulls as empty strings."""
        return cls([text or b"" for text in texts.cast(pa.large_binary()).to_pylist()])

    def __len__(self) -> int:
        return len(self.texts)

    def lower(self) -> "TextBlock":
        """Return a copy with ASCII letters lowercased. Byte offsets are unchanged."""
        return TextBlock([text.lower() for text in self.texts])

    def mask(self, mask_table: bytes) -> np.ndarray:
        """Return a mask of the bytes matched by a table from `byte_mask_table`."""
        return np.frombuffer(self.data.translate(mask_table), bool)

    def count(self, mask_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match `mask_table`, which must exclude the newline."""
        return segment_sums(self.mask(mask_table), self.bounds)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> TokenSpans:
        """Wrap ordered byte spans of this block as `TokenSpans`."""
        return TokenSpans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def tokens(self, mask_table: bytes = NON_SPACE) -> TokenSpans:
        """Tokenize into maximal runs of matching bytes (words by default). `mask_table` must exclude the newline."""
        edges = np.flatnonzero(np.diff(self.mask(mask_table), prepend=False))
        return self.spans(edges[::2].copy(), edges[1::2].copy())

"""Bit-parallel Levenshtein distance (Myers, 1999)."""

from collections import defaultdict
from os.path import commonprefix

import numpy as np

# Number of characters that fit in one machine word, at one bit per character.
PREFIX_LENGTH = 64

_NUM_CHAR_CLASSES = 64
# Batch size limits: with fewer pairs, vectorizing is slower than a scalar loop; more words no longer fit in the cache.
_LEAST_PAIRS, _MOST_WORDS = 32, 2**12
_CHUNK_LENGTH = 2_000
_LOOKAHEAD = 4
# Multi-word addition reserves the top bit of each word for the carry.
_LIMB_BITS = PREFIX_LENGTH - 1


def edit_distance(left: str, right: str) -> int:
    """Return the minimum number of character insertions, deletions and substitutions that turn `left` into `right`."""
    for _ in range(2):
        common_length = len(commonprefix([left, right]))
        left = left[common_length:][::-1]
        right = right[common_length:][::-1]
    match_masks = defaultdict(int)
    for position, character in enumerate(left):
        match_masks[character] |= 1 << position
    full_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = full_mask, 0
    for character in right:
        matches = match_masks[character] | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
        horiz_pos = (vert_neg | (diag_zero | vert_pos) ^ full_mask) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | (diag_zero | horiz_pos) ^ full_mask) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def word_upper_bound(left: str, right: str) -> int:
    """Return an upper bound on edit distance by greedily matching words in order and deleting or inserting the rest."""
    right_words = right.split(" ")
    position = 0
    matched_chars = 0
    for word in left.split(" "):
        if word in right_words[position : position + _LOOKAHEAD]:
            position = right_words.index(word, position) + 1
            matched_chars = matched_chars + len(word) + 1
    return len(left) + len(right) + 2 - 2 * matched_chars


def _chunk_upper_bound(left: str, right: str) -> int:
    """Return an upper bound on edit distance by summing the distances between corresponding chunks."""
    num_chunks = len(left) // _CHUNK_LENGTH + 1

    def split_into_chunks(text: str) -> list[str]:
        return [
            text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
            for i in range(num_chunks)
        ]

    return sum(map(edit_distance, split_into_chunks(left), split_into_chunks(right)))


def _lcs_lower_bound(left: str, right: str) -> int:
    """Count the longer text's characters outside the longest common subsequence (LCS). Each requires an edit."""
    match_masks = defaultdict(int)
    for position, character in enumerate(left):
        match_masks[character] |= 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for character in right:
        matches = unmatched & match_masks[character]
        unmatched = unmatched + matches | unmatched ^ matches
    return max(len(right) - len(left), 0) + (unmatched & full_mask).bit_count()


def prefix_lower_bounds(
    prefixes: np.ndarray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute `_lcs_lower_bound` for many pairs, given each text's first `PREFIX_LENGTH` characters as a row of bytes.

    The result never exceeds the distance between the full texts. Character class collisions can only lower it.
    """
    unique_rows, inverse = np.unique(left, return_inverse=True)
    position_bits = np.where(
        np.arange(PREFIX_LENGTH) < lengths[unique_rows, None],
        np.uint64(1) << np.arange(PREFIX_LENGTH, dtype=np.uint64),
        0,
    )
    match_masks = np.zeros(len(unique_rows) * _NUM_CHAR_CLASSES, np.uint64)
    np.add.at(
        match_masks,
        (
            np.arange(len(unique_rows))[:, None] * _NUM_CHAR_CLASSES
            + prefixes[unique_rows] % _NUM_CHAR_CLASSES
        ).ravel(),
        position_bits.ravel(),
    )
    unmatched = np.full(len(left), 2**PREFIX_LENGTH - 1, np.uint64)
    inverse = inverse * _NUM_CHAR_CLASSES
    for char_classes in (
        prefixes[right, : lengths[right].max(initial=0)] & _NUM_CHAR_CLASSES - 1
    ).T:
        matches = unmatched & match_masks.take(inverse + char_classes)
        unmatched = unmatched + matches | unmatched ^ matches
    return np.minimum(
        np.maximum(lengths[left], lengths[right]), PREFIX_LENGTH
    ) - np.bitwise_count(~unmatched)


def _class_columns(
    texts: list[bytes], rows: np.ndarray, padded_length: int
) -> np.ndarray:
    return (
        np.array([texts[row] for row in rows], f"S{padded_length}")
        .view(np.uint8)
        .reshape(-1, padded_length)
        .T
        & _NUM_CHAR_CLASSES - 1
    )


def _bit_parallel_distances(
    texts: list[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute edit distances for a batch of text pairs, comparing bytes by character class.

    Each left text spans several machine words, processed as a wavefront: every word lags one column behind the next
    lower word, so that its carries are ready in time and all words can advance together.
    """
    left_lengths, right_lengths = (
        np.array([len(texts[row]) for row in side]) for side in (left, right)
    )
    num_words, num_pairs, (unique_rows, row) = (
        -(-left_lengths.max() // PREFIX_LENGTH),
        len(left),
        np.unique(left, return_inverse=True),
    )
    mask_offsets = (
        np.arange(num_words * len(unique_rows)).reshape(num_words, -1)
        * _NUM_CHAR_CLASSES
    )
    word_indices = np.arange(num_words)[:, None]
    match_masks = np.zeros(mask_offsets.size * _NUM_CHAR_CLASSES, np.uint64)
    left_classes = _class_columns(texts, unique_rows, num_words * PREFIX_LENGTH)
    for bit in range(PREFIX_LENGTH):
        match_masks[mask_offsets + left_classes[bit::PREFIX_LENGTH]] |= np.uint64(
            1 << bit
        )

    mask_offsets = mask_offsets.take(row, axis=1)
    fully_active_steps = range(num_words - 1, right_lengths.min())
    right_classes = np.pad(
        _class_columns(texts, right, right_lengths.max()),
        ((num_words - 1, num_words - 1), (0, 0)),
    ).copy()
    vert_pos = np.full((num_words, num_pairs), 2**PREFIX_LENGTH - 1, np.uint64)
    vert_neg = np.zeros((num_words, num_pairs), np.uint64)
    carry_pos = np.ones((num_words + 1, num_pairs), np.uint64)
    carry_neg = np.zeros((num_words + 1, num_pairs), np.uint64)
    for step in range(right_lengths.max() + num_words - 1):
        matches = (
            match_masks.take(
                mask_offsets + right_classes[step : step + num_words][::-1]
            )
            | vert_neg
            | carry_neg[:-1]
        )
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        shifted_pos = horiz_pos << 1 | carry_pos[:-1]
        shifted_neg = horiz_neg << 1 | carry_neg[:-1]
        carry_pos[1:], carry_neg[1:] = (
            horiz_pos >> PREFIX_LENGTH - 1,
            horiz_neg >> PREFIX_LENGTH - 1,
        )
        next_deltas = shifted_neg | ~(diag_zero | shifted_pos), shifted_pos & diag_zero
        if step not in fully_active_steps:
            next_deltas = np.where(
                np.where(step < word_indices, right_lengths.max(), step - word_indices)
                < right_lengths,
                next_deltas,
                (vert_pos, vert_neg),
            )
        vert_pos, vert_neg = next_deltas
    valid_bits = ~(
        np.uint64(2**PREFIX_LENGTH - 1)
        << (left_lengths - word_indices * PREFIX_LENGTH)
        .clip(0, PREFIX_LENGTH)
        .astype(np.uint64)
    )
    return right_lengths + (
        np.bitwise_count(vert_pos & valid_bits).astype(np.int64)
        - np.bitwise_count(vert_neg & valid_bits)
    ).sum(axis=0)


def distance_lower_bounds(
    texts: list[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return lower bounds on the edit distances between pairs of non-empty texts.

    The bounds are close where enough pairs of similar length can be batched, and 0 otherwise.
    """
    lengths = np.array([len(text) for text in texts], np.int64)[left]
    bounds = np.zeros(len(left), np.int64)
    length_buckets = np.frexp(lengths // PREFIX_LENGTH)[1]
    for bucket in np.unique(length_buckets):
        pair_indices = np.flatnonzero(length_buckets == bucket)
        for batch in np.array_split(
            pair_indices[np.argsort(lengths[pair_indices])],
            lengths[pair_indices].sum() // PREFIX_LENGTH // _MOST_WORDS + 1,
        ):
            if len(batch) >= _LEAST_PAIRS:
                bounds[batch] = _bit_parallel_distances(
                    texts, left[batch], right[batch]
                )
    return bounds


def _class_counts(text: bytes) -> np.ndarray:
    return np.bincount(
        np.frombuffer(text, np.uint8) & _NUM_CHAR_CLASSES - 1,
        minlength=_NUM_CHAR_CLASSES,
    )


def _bit_parallel_lcs_bounds(
    char_classes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute `_lcs_lower_bound` for pairs of rows of `char_classes`.

    The row length must be a multiple of `_LIMB_BITS`. Words advance as a wavefront, as in `_bit_parallel_distances`.
    """
    length, (unique_rows, inverse) = char_classes.shape[1], np.unique(
        left, return_inverse=True
    )
    num_words = length // _LIMB_BITS
    limb_mask = np.uint64(2**_LIMB_BITS - 1)
    # The right texts are padded on both sides with an extra sentinel class that matches nothing.
    mask_offsets = np.arange(num_words * len(unique_rows)).reshape(num_words, -1) * (
        _NUM_CHAR_CLASSES + 1
    )
    match_masks = np.zeros(mask_offsets.size * (_NUM_CHAR_CLASSES + 1), np.uint64)
    left_classes = char_classes[unique_rows].T
    for bit in range(_LIMB_BITS):
        match_masks[mask_offsets + left_classes[bit::_LIMB_BITS]] |= np.uint64(1 << bit)

    mask_offsets = mask_offsets.take(inverse, axis=1)
    right_classes = np.full(
        (length + 2 * num_words - 2, len(right)), _NUM_CHAR_CLASSES, np.uint8
    )
    right_classes[num_words - 1 : length + num_words - 1] = char_classes[right].T
    unmatched = np.full(mask_offsets.shape, limb_mask)
    carries = np.zeros((num_words + 1, len(left)), np.uint64)
    for step in range(length + num_words - 1):
        matches = (
            match_masks.take(
                mask_offsets + right_classes[step : step + num_words][::-1], mode="wrap"
            )
            & unmatched
        )
        total = unmatched + matches + carries[:-1]
        np.right_shift(total, _LIMB_BITS, out=carries[1:])
        unmatched = (total | unmatched ^ matches) & limb_mask
    return np.bitwise_count(unmatched).sum(axis=0, dtype=np.int64)


def _prefix_suffix_lower_bounds(
    texts: list[bytes], left: np.ndarray, right: np.ndarray, num_words: int
) -> np.ndarray:
    """Sum `_lcs_lower_bound` over each pair's prefixes and suffixes. The sum is a valid bound if they don't overlap."""
    affix_length, (unique_rows, inverse) = num_words * _LIMB_BITS, np.unique(
        [left, right], return_inverse=True
    )
    affixes = b"".join(
        texts[row][:affix_length] + texts[row][: -affix_length - 1 : -1]
        for row in unique_rows.tolist()
    )
    char_classes = (
        np.frombuffer(affixes, np.uint8).reshape(-1, affix_length)
        & _NUM_CHAR_CLASSES - 1
    )
    return (
        _bit_parallel_lcs_bounds(
            char_classes, *np.hstack([2 * inverse, 2 * inverse + 1])
        )
        .reshape(2, -1)
        .sum(axis=0)
    )


def _quantize_sizes(sizes: np.ndarray) -> np.ndarray:
    """Round sizes down to two significant bits, so that many pairs share a size and can be batched."""
    dropped_bits = np.maximum(np.frexp(sizes)[1] - 2, 0)
    return sizes >> dropped_bits << dropped_bits


def filter_by_lower_bounds(
    texts: list[bytes], left: np.ndarray, right: np.ndarray, max_distances: np.ndarray
) -> np.ndarray:
    """Return the indices of the pairs of non-empty texts whose lower bounds are all within `max_distances`.

    Bounds run cheapest first, each on the remaining pairs only: character counts, short prefixes and suffixes, long
    prefixes and suffixes, then full texts.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    class_counts = np.array([_class_counts(text) for text in texts], np.int32).reshape(
        -1, _NUM_CHAR_CLASSES
    )
    is_candidate = (
        np.maximum(lengths[left], lengths[right])
        - np.minimum(class_counts[left], class_counts[right]).sum(axis=1)
        <= max_distances
    )

    max_words = _quantize_sizes(
        np.minimum(lengths[left], lengths[right]) // (2 * _LIMB_BITS)
    )
    # Unrelated texts share about half their characters, so affixes as long as the maximum distance reject most pairs.
    min_words = np.minimum(
        _quantize_sizes(5 * max_distances // (4 * _LIMB_BITS) + 1), max_words
    )
    for affix_words in (min_words, np.where(max_words > min_words, max_words, 0)):
        for num_words in np.unique(
            affix_words[is_candidate & (affix_words > 0)]
        ).tolist():
            pair_indices = np.flatnonzero(is_candidate & (affix_words == num_words))
            for batch in np.array_split(
                pair_indices, len(pair_indices) * num_words // _MOST_WORDS + 1
            ):
                if len(batch) >= _LEAST_PAIRS // 2:
                    is_candidate[batch] = (
                        _prefix_suffix_lower_bounds(
                            texts, left[batch], right[batch], num_words
                        )
                        <= max_distances[batch]
                    )
    remaining = np.flatnonzero(is_candidate)
    return remaining[
        distance_lower_bounds(texts, left[remaining], right[remaining])
        <= max_distances[remaining]
    ]


def low_bytes(text: str) -> bytes:
    """Return the low byte of each code point, so that equal characters map to equal bytes."""
    return text.encode("utf-32-le")[::4]


def is_within_edit_distance(left: str, right: str, max_distance: int) -> bool:
    """Return whether the edit distance is at most `max_distance`, checking cheaper bounds first."""
    if abs(len(left) - len(right)) > max_distance:
        return False
    if word_upper_bound(left, right) <= max_distance:
        return True
    if (
        max(len(left), len(right))
        - np.minimum(*(_class_counts(low_bytes(text)) for text in (left, right))).sum()
        > max_distance
    ):
        return False
    if len(left) >= _CHUNK_LENGTH and _chunk_upper_bound(left, right) <= max_distance:
        return True
    affix_slices = slice(2 * max_distance), slice(None, -2 * max_distance - 1, -1)
    if len(left) < _CHUNK_LENGTH and any(
        _lcs_lower_bound(left[affix], right[affix]) > max_distance
        for affix in affix_slices
    ):
        return False
    return edit_distance(left, right) <= max_distance

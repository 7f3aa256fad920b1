"""Remove long passages that duplicate earlier text in the corpus.

Newline-delimited paragraphs are matched by MinHash LSH and exact Jaccard similarity, keeping the first in each
connected component. Short paragraphs are sketched with their neighbours and removed if similar to earlier text.
Paragraph matching misses passages that start or end mid-paragraph, so every sliding window of `min_words` words is
also compared. Windows must match exactly, so a single band is sufficient: the minimum hash of the window's long
shingles, which most adjacent windows share.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.matching import (
    UNITS_SCHEMA,
    find_units_with_earlier_match,
    find_duplicate_units,
)
from gridframe.llm.minhash import MinHash
from gridframe.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    spans_by_document,
    word_mask_to_spans,
    spans_to_word_mask,
)
from gridframe.llm.tasks import (
    DOCUMENT_KEY,
    add_columns,
    join_document_columns,
    flat_map_blocks,
    keyed_texts,
    unique_column_name,
)
from gridframe.llm.text import (
    LINE_CONTENT,
    TextBlock,
    TokenSpans,
    sizes_to_bounds,
    coverage_mask,
    text_digests,
    bounds_to_segment_ids,
    segment_sums,
    concat_ranges,
    find_repeated_hashes,
    hash_ranges,
    sliding_windows,
)
from gridframe.llm.workspace import Workspace, checkpoint_and_cleanup

MAX_BANDS = 20

_POSITION_COLUMNS = [*DOCUMENT_KEY, "first"]


def _find_passages(
    sizes: np.ndarray, text_idx: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the first and last paragraph index of each passage, given paragraph word counts and text indices.

    A long paragraph is its own passage. A short one starts one passage and ends another, each using the fewest
    adjacent short paragraphs needed to reach `min_words`.
    """
    bounds = sizes_to_bounds(sizes)
    long_counts = sizes_to_bounds(sizes >= min_words)
    indices = np.arange(len(sizes))
    first = np.append(
        indices, np.searchsorted(bounds, bounds[1:] - min_words, "right") - 1
    )
    last = np.append(np.searchsorted(bounds, bounds[:-1] + min_words) - 1, indices)
    first, last = passages = np.stack([first, last])[
        :, (first >= 0) & (last < len(sizes))
    ]
    is_valid = (first == last) | (text_idx[first] == text_idx[last]) & (
        long_counts[first] == long_counts[last + 1]
    )
    return np.unique(passages[:, is_valid], axis=1)


def _find_orphan_paragraphs(
    sizes: np.ndarray, text_idx: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the first index of each maximal run of short paragraphs in a text totalling fewer than `min_words`."""
    is_long = sizes >= min_words
    run_starts = np.flatnonzero(np.diff(2 * text_idx + is_long, prepend=-1))
    return run_starts[
        segment_sums(sizes, np.append(run_starts, len(sizes))) < min_words
    ]


def find_similar_paragraphs(
    texts: DataFrame, minhash: MinHash, min_words: int
) -> DataFrame:
    """Find near-duplicates of earlier paragraphs and return their `removed_spans` per affected `DOCUMENT_KEY`."""

    def sketch_passages(block: TextBlock, ranks: pa.Array, variants: pa.Array) -> list:
        block = block.lower()
        words = block.tokens()
        lines = block.tokens(LINE_CONTENT)
        word_starts, word_ends = (
            np.searchsorted(words.starts, offsets)
            for offsets in (lines.starts, lines.ends)
        )
        non_empty = np.flatnonzero(word_ends > word_starts)
        text_idx = bounds_to_segment_ids(lines.bounds)
        first_lines, last_lines = non_empty[
            _find_passages(
                (word_ends - word_starts)[non_empty], text_idx[non_empty], min_words
            )
        ]
        # Pad orphan paragraphs with the following words, or with the preceding words at the end of a text.
        orphans = non_empty[
            _find_orphan_paragraphs(
                (word_ends - word_starts)[non_empty], text_idx[non_empty], min_words
            )
        ]
        orphans = orphans[words.counts[text_idx[orphans]] >= min_words]
        padded_starts = np.minimum(
            word_starts[orphans], words.bounds[text_idx[orphans] + 1] - min_words
        )

        starts = np.append(lines.starts[first_lines], words.starts[padded_starts])
        ends = np.append(
            lines.ends[last_lines], words.ends[padded_starts + min_words - 1]
        )
        word_starts = np.append(word_starts[first_lines], padded_starts)
        word_ends = np.append(word_ends[last_lines], padded_starts + min_words)
        text_idx = text_idx[np.append(first_lines, orphans)]
        overlapping = np.append(
            first_lines < last_lines, np.ones(len(padded_starts), bool)
        )
        sketches = minhash.sketches(
            *minhash.shingle_hashes(
                words.hashes(), word_starts, word_ends - word_starts
            )
        )
        digests = text_digests(
            block.data[start:end] for start, end in zip(starts, ends)
        )
        text_offsets = block.bounds[text_idx]
        return [
            ranks.take(text_idx),
            variants.take(text_idx),
            starts - text_offsets,
            ends - text_offsets,
            digests,
            sketches,
            overlapping,
        ]

    with Workspace(texts.sparkSession) as workspace:
        units_df = workspace.keep(
            flat_map_blocks(
                texts, sketch_passages, f"{UNITS_SCHEMA}, overlapping boolean"
            )
        )
        with Workspace(texts.sparkSession) as cluster_workspace:
            long_duplicates_df = checkpoint_and_cleanup(
                find_duplicate_units(
                    cluster_workspace, units_df.where("NOT overlapping"), texts, minhash
                ).drop("first_rank")
            )
        return checkpoint_and_cleanup(
            spans_by_document(
                long_duplicates_df.union(
                    find_units_with_earlier_match(workspace, units_df, texts, minhash)
                ),
                "removed_spans",
            )
        )


def _hash_sliding_windows(
    block: TextBlock, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the band and hash of every window of `window_size` words, and the bounds of each text's windows."""
    words = block.lower().tokens()
    shingle_size = (window_size + 1) // 2
    hashes, (starts, bounds) = words.hashes(), sliding_windows(
        words.bounds, window_size
    )
    shingle_starts = np.arange(max(len(hashes) - shingle_size + 1, 0))
    min_hashes = hash_ranges(hashes, shingle_starts, shingle_starts + shingle_size)
    num_covered = 1
    while step := min(num_covered, window_size - shingle_size + 1 - num_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step
    return (
        min_hashes[starts].view(np.int64),
        hash_ranges(hashes, starts, starts + window_size),
        bounds,
    )


def _flatten_ranges(ranges: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten lists of window ranges into arrays of row index, `first` window and window count `n`."""
    flat_ranges = ranges.flatten()
    row_idx = np.repeat(np.arange(len(ranges)), ranges.value_lengths().fill_null(0))
    return (
        row_idx,
        flat_ranges.field("first").to_numpy(),
        flat_ranges.field("n").to_numpy(),
    )


def _filter_shared_bands(workspace: Workspace, ranges_df: DataFrame) -> DataFrame:
    shared_bands_df = (
        ranges_df.groupBy("band")
        .agg(F.sum("weight").alias("weight"))
        .where("weight > 1")
        .select("band")
    )
    return ranges_df.join(workspace.keep(shared_bands_df), "band")


def _find_duplicate_windows(
    workspace: Workspace, texts: DataFrame, ranges_df: DataFrame, window_size: int
) -> DataFrame:
    """Return the `DOCUMENT_KEY` and offset `first` of each window that duplicates an earlier one within the ranges."""

    def explode_windows(
        block: TextBlock, ranks: pa.Array, variants: pa.Array, ranges: pa.ListArray
    ) -> list:
        (bands, hashes, bounds), (text_idx, starts, counts) = _hash_sliding_windows(
            block, window_size
        ), _flatten_ranges(ranges)
        text_idx = np.repeat(text_idx, counts)
        word_offsets = concat_ranges(starts, counts)
        window_idx = bounds[text_idx] + word_offsets
        return [
            ranks.take(text_idx),
            variants.take(text_idx),
            word_offsets,
            bands[window_idx],
            hashes[window_idx].view(np.int64),
        ]

    doc_ranges_df = workspace.keep(
        ranges_df.groupBy(*DOCUMENT_KEY).agg(
            F.collect_list(F.struct("first", "n")).alias("wanted")
        )
    )
    source_df = texts.join(doc_ranges_df, DOCUMENT_KEY).select(
        "text", *DOCUMENT_KEY, "wanted"
    )
    windows_df = workspace.keep(
        flat_map_blocks(
            source_df,
            explode_windows,
            "rank long, variant long, first int, band long, hash long",
        )
    )
    duplicate_keys_df = workspace.keep(
        windows_df.groupBy("band", "hash").count().where("count > 1").drop("count")
    )
    windows_df = workspace.keep(windows_df.join(duplicate_keys_df, ["band", "hash"]))
    originals_df = windows_df.groupBy("band", "hash").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("original")
    )
    return windows_df.join(workspace.keep(originals_df), ["band", "hash"]).where(
        F.struct(*_POSITION_COLUMNS) != F.col("original")
    )


def repeated_runs(texts: DataFrame, window_size: int) -> DataFrame:
    """Find word windows that duplicate an earlier one and return their ranges as `runs` per affected `DOCUMENT_KEY`.

    Consecutive windows with the same band form a range, and only ranges with a repeated band are candidates. A range
    equal to an earlier one is a duplicate in full, so only the rest, at the edges of duplicate passages, are compared
    window by window. Ranges and windows are considered equal if band and hash (128 bits in total) match.
    """

    def build_ranges(block: TextBlock, ranks: pa.Array, variants: pa.Array) -> list:
        bands, hashes, bounds = _hash_sliding_windows(block, window_size)
        edges = np.union1d(np.flatnonzero(np.diff(bands)) + 1, bounds)
        text_idx = np.searchsorted(bounds, edges[:-1], "right") - 1
        # In periodic text, windows repeat within one range; without extra weight their band would appear unique.
        weight = 1 + (segment_sums(find_repeated_hashes(hashes, bounds)[0], edges) > 0)
        position = [
            ranks.take(text_idx),
            variants.take(text_idx),
            edges[:-1] - bounds[text_idx],
        ]
        return [
            *position,
            np.diff(edges),
            weight,
            bands[edges[:-1]],
            segment_sums(hashes.view(np.int64), edges),
        ]

    with Workspace(texts.sparkSession) as workspace:
        schema = "rank long, variant long, first int, n int, weight int, band long, hash long"
        candidates_df = workspace.keep(
            _filter_shared_bands(
                workspace, workspace.keep(flat_map_blocks(texts, build_ranges, schema))
            )
        )
        first_occurrence = F.min(
            F.struct(F.struct(*_POSITION_COLUMNS).alias("original"), "n", "weight")
        ).alias("first")
        distinct_df = workspace.keep(
            candidates_df.groupBy("band", "hash")
            .agg(first_occurrence)
            .select("band", "hash", "first.*")
        )
        duplicate_ranges_df = candidates_df.join(
            distinct_df.drop("n", "weight"), ["band", "hash"]
        )
        duplicate_ranges_df = duplicate_ranges_df.where(
            F.struct(*_POSITION_COLUMNS) != F.col("original")
        ).select(*_POSITION_COLUMNS, "n")
        duplicate_windows_df = _find_duplicate_windows(
            workspace,
            texts,
            _filter_shared_bands(workspace, distinct_df).select("original.*", "n"),
            window_size,
        )
        duplicates_df = duplicate_ranges_df.union(
            duplicate_windows_df.select(*_POSITION_COLUMNS, F.lit(1))
        )
        return checkpoint_and_cleanup(
            duplicates_df.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set(F.struct("first", "n")).alias("runs")
            )
        )


def _window_word_mask(
    words: TokenSpans, ranges: pa.ListArray, window_size: int
) -> np.ndarray:
    text_idx, starts, counts = _flatten_ranges(ranges)
    return coverage_mask(
        len(words),
        words.bounds[text_idx] + starts,
        words.bounds[text_idx] + starts + counts - 1 + window_size,
    )


def dedup_substrings(
    docs: DataFrame,
    min_words: int = 50,
    shingle_size: int = 5,
    threshold: float = 0.8,
    miss: float = 1e-3,
) -> DataFrame:
    """Remove duplicate passages of at least `min_words` from `text`; add `n_words`, `n_removed` and `removed_spans`.

    Keeps the first occurrence, ordered by id and then position. Paragraphs match if their Jaccard similarity over
    `shingle_size`-word shingles reaches `threshold`, and the bands are tuned for a false negative rate of at most
    `miss`. Shorter paragraphs are extended to `min_words` with adjacent short paragraphs or, failing that, with words
    from an adjacent long one.

    Exact duplicates are always found. ASCII case and whitespace are ignored. Documents with nothing removed keep
    their text, including null; documents with everything removed get an empty string.
    """
    texts = keyed_texts(docs)
    runs_col = unique_column_name()
    paragraphs_df = find_similar_paragraphs(
        texts, MinHash(shingle_size, threshold, miss, MAX_BANDS, batches=1), min_words
    )
    duplicates_df = paragraphs_df.join(
        repeated_runs(texts, min_words).withColumnRenamed("runs", runs_col),
        DOCUMENT_KEY,
        "full",
    )

    def merge_spans(
        block: TextBlock, spans: pa.ListArray, ranges: pa.ListArray
    ) -> list:
        words = block.tokens()
        is_removed = spans_to_word_mask(block, words, spans) | _window_word_mask(
            words, ranges, min_words
        )
        return [
            words.counts,
            segment_sums(is_removed, words.bounds),
            word_mask_to_spans(block, words, is_removed),
        ]

    schema = f"n_words long, n_removed long, removed_spans {SPANS_TYPE}"
    annotated_df = add_columns(
        join_document_columns(docs, duplicates_df),
        merge_spans,
        schema,
        ["text", "removed_spans", runs_col],
    )
    return remove_spans(annotated_df.drop(runs_col), "removed_spans")

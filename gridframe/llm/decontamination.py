"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores whitespace
and punctuation. The benchmark n-grams are broadcast as a hash set, every document n-gram is looked up in it, and each
hash match is verified against the actual words. The documents are never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    word_mask_to_spans,
    spans_to_word_mask,
)
from gridframe.llm.tasks import add_columns, flat_map_blocks, share
from gridframe.llm.text import (
    ALPHANUMERIC,
    TextBlock,
    TokenSpans,
    bounds_to_segment_ids,
    segment_sums,
    hash_ranges,
    shingles,
    sliding_windows,
)
from gridframe.llm.workspace import checkpoint_and_cleanup

INDEX_BYTES = 2**26

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FILTER_BITS = 22
_ENTRY_OVERHEAD_BYTES = 24
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


def _extract_phrase(words: TokenSpans, start: int, end: int) -> bytes:
    return b" ".join(
        _WORD.findall(words.data, words.starts[start], words.ends[end - 1])
    )


def benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per word n-gram of each benchmark item.

    An item shorter than `ngram_size` yields a single n-gram, and an item without words yields none.
    """

    def extract_ngrams(block: TextBlock, item_ids: pa.Array) -> list:
        words = block.lower().tokens(ALPHANUMERIC)
        starts, ends, bounds = shingles(words.bounds[:-1], words.counts, ngram_size)
        phrases = [
            _extract_phrase(words, start, end) for start, end in zip(starts, ends)
        ]
        hashes = hash_ranges(words.hashes(), starts, ends).view(np.int64)
        return [
            hashes,
            ends - starts,
            phrases,
            item_ids.take(bounds_to_segment_ids(bounds)),
        ]

    items = benchmark.select("text", F.col("item_id").cast("string"))
    return flat_map_blocks(
        items, extract_ngrams, "hash long, width int, phrase binary, item_id string"
    )


class NgramIndex:
    """Benchmark n-grams sorted by hash, with a prefilter on the low hash bits that rejects most lookups early."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by("hash")
        self._hashes = entries["hash"].to_numpy()
        self._widths = np.unique(entries["width"]).tolist()
        self._phrases = entries["phrase"].combine_chunks()
        self._items = entries["item_id"].combine_chunks()
        self._endings = np.zeros(2**_FILTER_BITS, bool)
        self._endings[self._hashes & (2**_FILTER_BITS - 1)] = True

    def occurrences(
        self, words: TokenSpans
    ) -> Iterator[tuple[np.ndarray, int, set[str]]]:
        """Yield the start positions, size and item ids of each benchmark n-gram found in `words`."""
        word_hashes = words.hashes()
        for ngram_size in self._widths:
            starts, _ = sliding_windows(words.bounds, ngram_size)
            hashes = hash_ranges(word_hashes, starts, starts + ngram_size).view(
                np.int64
            )
            candidates = np.flatnonzero(self._endings[hashes & (2**_FILTER_BITS - 1)])
            low, high = (
                np.searchsorted(self._hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            starts_by_ngram = defaultdict(list)
            for start, entry_start, entry_end in np.column_stack(
                [starts[candidates], low, high]
            )[low < high].tolist():
                starts_by_ngram[
                    _extract_phrase(words, start, start + ngram_size),
                    entry_start,
                    entry_end,
                ].append(start)
            for (
                phrase,
                entry_start,
                entry_end,
            ), match_starts in starts_by_ngram.items():
                entries = zip(
                    self._phrases[entry_start:entry_end].to_pylist(),
                    self._items[entry_start:entry_end].to_pylist(),
                )
                if item_ids := {
                    item_id
                    for indexed_phrase, item_id in entries
                    if indexed_phrase == phrase
                }:
                    yield np.array(match_starts), ngram_size, item_ids - {None}


def _scan(docs: DataFrame, index: NgramIndex) -> DataFrame:
    """Scan the documents against one index and merge its matches into the existing `hit_spans` and `item_ids`."""
    broadcast_index = share(docs.sparkSession, index)

    def scan_block(
        block: TextBlock, spans: pa.ListArray, item_ids: pa.ListArray
    ) -> list:
        words = block.lower().tokens(ALPHANUMERIC)
        hit_mask = spans_to_word_mask(block, words, spans)
        item_ids_by_doc = [
            set(existing_ids or ()) for existing_ids in item_ids.to_pylist()
        ]
        for starts, ngram_size, matched_ids in broadcast_index.value.occurrences(words):
            hit_mask[starts[:, None] + np.arange(ngram_size)] = True
            for doc_number in set(words.bounds.searchsorted(starts, "right").tolist()):
                item_ids_by_doc[doc_number - 1] |= matched_ids
        return [
            words.counts,
            segment_sums(hit_mask, words.bounds),
            word_mask_to_spans(block, words, hit_mask),
            list(map(sorted, item_ids_by_doc)),
        ]

    return add_columns(
        docs, scan_block, _CONTAMINATION_SCHEMA, ["text", "hit_spans", "item_ids"]
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit` (words inside any benchmark n-gram), their `hit_spans`, and sorted matching `item_ids`.

    `benchmark` must have `item_id` and `text` columns. Rows with the same id form one item; items with a null id
    produce hits but are left out of `item_ids`. Null and empty texts have no words, and an empty benchmark matches
    nothing. The index size is estimated before broadcasting: above `index_bytes`, it is split into shards of about
    that size, with one pass over the documents per shard.
    """
    entries = checkpoint_and_cleanup(benchmark_ngrams(benchmark, ngram_size))
    entry_bytes = (
        F.octet_length("phrase")
        + F.coalesce(F.octet_length("item_id"), F.lit(0))
        + _ENTRY_OVERHEAD_BYTES
    )
    num_shards = math.ceil(
        (entries.agg(F.sum(entry_bytes)).first()[0] or 1) / index_bytes
    )
    annotated_docs = docs.withColumns(
        {
            "hit_spans": F.lit(None).cast(SPANS_TYPE),
            "item_ids": F.lit(None).cast("array<string>"),
        }
    )
    for shard in range(num_shards):
        shard_entries = entries.where(
            F.pmod(F.xxhash64("hash", "item_id"), F.lit(num_shards)) == shard
        ).distinct()
        annotated_docs = _scan(
            checkpoint_and_cleanup(annotated_docs) if shard else annotated_docs,
            NgramIndex(shard_entries.toArrow()),
        )
    return annotated_docs


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    ngram_size: int = 10,
) -> DataFrame:
    """Remove contaminated `documents`, or only their matching `spans`, and add the `find_contamination` columns."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    annotated_docs = find_contamination(docs, benchmark, ngram_size)
    return (
        annotated_docs.where(F.col("n_hit") == 0)
        if remove == "documents"
        else remove_spans(annotated_docs, "hit_spans")
    )

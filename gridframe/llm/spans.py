"""Utilities for building and removing text spans, represented as half-open UTF-8 byte ranges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.tasks import DOCUMENT_KEY, add_columns, unique_column_name
from gridframe.llm.text import (
    TextBlock,
    TokenSpans,
    sizes_to_bounds,
    coverage_mask,
    bounds_to_segment_ids,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def spans_by_document(df: DataFrame, output_col: str) -> DataFrame:
    """Collect `start` and `end` into one sorted array of spans per `DOCUMENT_KEY`."""
    return df.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(output_col)
    )


def block_spans(block: TextBlock, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert each text's spans to block-relative start and end offsets. Null lists are treated as empty."""
    flat_spans = spans.flatten()
    text_offsets = np.repeat(block.bounds[:-1], spans.value_lengths().fill_null(0))
    return (
        flat_spans.field("start").to_numpy() + text_offsets,
        flat_spans.field("end").to_numpy() + text_offsets,
    )


def spans_to_word_mask(
    block: TextBlock, words: TokenSpans, spans: pa.ListArray
) -> np.ndarray:
    """Return a mask of the words that start inside one of their text's spans."""
    return coverage_mask(
        len(words),
        *(
            np.searchsorted(words.starts, offsets)
            for offsets in block_spans(block, spans)
        ),
    )


def word_mask_to_spans(
    block: TextBlock, words: TokenSpans, mask: np.ndarray
) -> pa.ListArray:
    """Return one span per run of consecutive selected words in each text."""
    word_idx = np.flatnonzero(mask)
    text_idx = np.searchsorted(words.bounds, word_idx, "right") - 1
    is_start = np.diff(word_idx + text_idx, prepend=-2) > 1
    text_offsets = block.bounds[text_idx[is_start]]
    edges = [
        words.starts[word_idx[is_start]] - text_offsets,
        words.ends[word_idx[np.roll(is_start, -1)]] - text_offsets,
    ]
    flat_spans = pa.StructArray.from_arrays(
        [pa.array(edge, pa.int32()) for edge in edges], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_bounds(np.bincount(text_idx[is_start], minlength=len(block))),
        flat_spans,
    )


def _remove_text_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    """Remove sorted, disjoint spans from the text. If a removal leaves two adjacent separators, drop one."""
    result, pos = bytearray(), 0
    for start, end in spans:
        result += text[pos:start]
        before, after = result[-1:], text[end : end + 1]
        pos = end
        if after.isspace() and (
            before in (b"", b"\n") or before.isspace() and after != b"\n"
        ):
            pos += 1
        elif before.isspace() and after in (b"", b"\n"):
            del result[-1]
    return (result + text[pos:]).decode(errors="replace")


def remove_spans(docs: DataFrame, spans_col: str) -> DataFrame:
    """Remove the sorted, disjoint spans in `spans_col` from `text`. Texts without spans, even nulls, are unchanged."""
    edited_col = unique_column_name()

    def remove_block_spans(block: TextBlock, spans: pa.ListArray) -> list:
        flat_spans = spans.flatten()
        spans_by_text = [[] for _ in block.texts]
        text_idx = bounds_to_segment_ids(
            sizes_to_bounds(spans.value_lengths().fill_null(0))
        )
        for i, *span in zip(
            text_idx.tolist(),
            flat_spans.field("start").to_pylist(),
            flat_spans.field("end").to_pylist(),
        ):
            spans_by_text[i].append(span)
        return [
            [
                _remove_text_spans(text, text_spans) if text_spans else None
                for text, text_spans in zip(block.texts, spans_by_text)
            ]
        ]

    text_to_edit = F.when(F.size(spans_col) > 0, F.col("text")).alias("text")
    result_df = add_columns(
        docs, remove_block_spans, f"{edited_col} string", [text_to_edit, spans_col]
    )
    return result_df.withColumn("text", F.coalesce(edited_col, "text")).drop(edited_col)

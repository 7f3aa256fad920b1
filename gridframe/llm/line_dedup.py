"""Corpus-wide removal of exact and near-duplicate lines."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.matching import UNITS_SCHEMA, distinct_units, find_duplicate_units
from gridframe.llm.simhash import SimHash, normalise
from gridframe.llm.spans import SPANS_TYPE, remove_spans, spans_by_document
from gridframe.llm.tasks import join_document_columns, flat_map_blocks, keyed_texts
from gridframe.llm.text import (
    LINE_CONTENT,
    TextBlock,
    text_digests,
    bounds_to_segment_ids,
)
from gridframe.llm.workspace import Workspace, checkpoint_and_cleanup


def find_duplicate_lines(docs: DataFrame, simhash: SimHash) -> DataFrame:
    """Return `removed_spans` per `DOCUMENT_KEY`, covering all but the first line of each duplicate group.

    Documents with no lines to remove are omitted.
    """

    def fingerprint_lines(
        block: TextBlock, ranks: pa.Array, variants: pa.Array
    ) -> list:
        lines = block.tokens(LINE_CONTENT)
        normalised = [normalise(line) for line in block.data.split(b"\n") if line]
        non_empty = np.flatnonzero([len(line) for line in normalised])
        doc_indices, normalised = bounds_to_segment_ids(lines.bounds)[non_empty], list(
            filter(None, normalised)
        )
        starts, ends = (
            offsets[non_empty] - block.bounds[doc_indices]
            for offsets in (lines.starts, lines.ends)
        )
        signatures = (
            text_digests(normalised),
            simhash.fingerprints(normalised),
            simhash.early_outlines(normalised),
        )
        return [
            ranks.take(doc_indices),
            variants.take(doc_indices),
            starts,
            ends,
            *signatures,
        ]

    with Workspace(docs.sparkSession) as workspace:
        # Fingerprints dominate storage, so retain them only for distinct lines.
        with Workspace(docs.sparkSession) as temp_workspace:
            lines = temp_workspace.keep(
                flat_map_blocks(
                    keyed_texts(docs),
                    fingerprint_lines,
                    f"{UNITS_SCHEMA}, outline binary",
                )
            )
            nodes = workspace.keep(distinct_units(lines, "outline"))
            units = workspace.keep(lines.drop("sketch"))
        duplicates = find_duplicate_units(
            workspace, units, keyed_texts(docs), simhash, nodes=nodes
        )
        return checkpoint_and_cleanup(spans_by_document(duplicates, "removed_spans"))


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, miss: float = 0.01
) -> DataFrame:
    """Deduplicate similar lines, keeping each connected component's first line in the document with the lowest id.

    Duplicates and their line feeds are removed from `text`, and their positions are recorded in `removed_spans`.
    Blank lines and lines with only ASCII punctuation are kept. If no lines are removed, the text is unchanged, even
    if null; if all are removed, it becomes an empty string.

    Lines are compared if they share a `SimHash` block, and match if their edit similarity is at least `threshold`.
    The number of blocks is chosen to bound the false negative rate by `miss` for long lines that differ by word
    substitutions at the threshold, or by typos in up to 5% of characters. Recall is lower at higher typo rates.
    """
    docs_with_spans = join_document_columns(
        docs, find_duplicate_lines(docs, SimHash(threshold, miss))
    )
    spans = F.coalesce("removed_spans", F.array().cast(SPANS_TYPE))
    return remove_spans(
        docs_with_spans.withColumn("removed_spans", spans), "removed_spans"
    )

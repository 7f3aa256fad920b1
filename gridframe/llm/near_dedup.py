"""Near-duplicate document detection using MinHash LSH, Bayesian pruning and verification on full shingle sets.

Documents match if their `width`-word shingles have a Jaccard similarity of at least `threshold`, and each connected
component forms a group. `miss` bounds the false negative rate per pair. Null, empty and blank texts never match.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridframe.llm.matching import UNITS_SCHEMA, find_duplicate_units
from gridframe.llm.minhash import MinHash
from gridframe.llm.tasks import (
    DOCUMENT_KEY,
    flat_map_blocks,
    identity,
    keyed_texts,
    unique_column_name,
)
from gridframe.llm.text import TextBlock, text_digests, find_repeated_hashes
from gridframe.llm.workspace import Workspace, checkpoint_and_cleanup


def _assign_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, `doc_id`, `n_shingles` and `first_rank` (null for the first in a group)."""

    def compute_sketches(
        block: TextBlock, ranks: pa.Array, variants: pa.Array, doc_ids: pa.Array
    ) -> list:
        block = block.lower()
        words = block.tokens()
        shingles = minhash.shingle_hashes(
            words.hashes(), words.bounds[:-1], words.counts
        )
        doc_spans = [0] * len(block), [len(text) for text in block.texts]
        sketches = minhash.sketches(*shingles)
        return [
            ranks,
            variants,
            *doc_spans,
            text_digests(block.texts),
            sketches,
            doc_ids,
            find_repeated_hashes(*shingles)[1],
        ]

    with Workspace(docs.sparkSession) as workspace:
        texts = docs.select("text", *identity(), F.col("doc_id").cast("long"))
        units = workspace.keep(
            flat_map_blocks(
                texts, compute_sketches, f"{UNITS_SCHEMA}, doc_id long, n_shingles long"
            )
        )
        duplicates = find_duplicate_units(
            workspace, units.where("n_shingles > 0"), keyed_texts(docs), minhash
        )
        rows = units.select(*DOCUMENT_KEY, "doc_id", "n_shingles")
        return checkpoint_and_cleanup(
            rows.join(
                duplicates.select(*DOCUMENT_KEY, "first_rank"), DOCUMENT_KEY, "left"
            )
        )


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, miss: float = 1e-6
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning only `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the group's lowest id, or null if none of its documents has an id. `kept` flags rows with that id.
    """
    component_id = F.when(
        F.col("first_rank") < F.col("rank"), F.col("first_rank")
    ).otherwise(F.col("doc_id"))
    return _assign_groups(docs, MinHash(width, threshold, miss)).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, miss: float = 1e-6
) -> DataFrame:
    """Keep exactly one row with the lowest id from each near-duplicate group, leaving all columns unchanged.

    Rows with the same id and text are also deduplicated, even if the text is empty.
    """
    key_aliases = {key: unique_column_name() for key in DOCUMENT_KEY}
    row_number_column = unique_column_name()
    duplicates = _assign_groups(docs, MinHash(width, threshold, miss)).where(
        "first_rank IS NOT NULL"
    )
    non_text_columns = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    window = Window.partitionBy(*key_aliases.values()).orderBy(
        F.xxhash64(F.struct(*non_text_columns).cast("string"))
    )
    keyed = docs.withColumns(dict(zip(key_aliases.values(), identity())))
    deduplicated = keyed.withColumn(
        row_number_column, F.row_number().over(window)
    ).where(F.col(row_number_column) == 1)
    duplicate_keys = (
        duplicates.select(*DOCUMENT_KEY).distinct().withColumnsRenamed(key_aliases)
    )
    return deduplicated.join(
        duplicate_keys, list(key_aliases.values()), "left_anti"
    ).drop(row_number_column, *key_aliases.values())

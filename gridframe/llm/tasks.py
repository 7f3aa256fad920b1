"""Helpers for running NumPy code on blocks of text inside Spark tasks."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe.llm.text import TextBlock, batch_slices

# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 2**19

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOCUMENT_KEY = ["rank", "variant"]


def identity() -> list[Column]:
    """Return the `DOCUMENT_KEY` column expressions, derived from `doc_id` and `text`."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [
        rank.alias("rank"),
        F.xxhash64(F.col("doc_id").isNull(), "text").alias("variant"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `text` and the `DOCUMENT_KEY` columns."""
    return docs.select("text", *identity())


def unique_column_name() -> str:
    """Generate a column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and keep only the input columns, protecting all but `doc_id` and `text` from overwrites."""
    aliases = [
        name if name in ("doc_id", "text") else unique_column_name()
        for name in docs.columns
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def join_document_columns(docs: DataFrame, attributes_df: DataFrame) -> DataFrame:
    """Left join `attributes_df`, which must have at most one row per `DOCUMENT_KEY`. Unmatched documents get nulls."""
    key_aliases = {key: unique_column_name() for key in DOCUMENT_KEY}
    keyed_df = docs.withColumns(dict(zip(key_aliases.values(), identity())))
    keyed_df = keyed_df.drop(
        *(name for name in attributes_df.columns if name not in DOCUMENT_KEY)
    )
    return keyed_df.join(
        attributes_df.withColumnsRenamed(key_aliases),
        list(key_aliases.values()),
        "left",
    ).drop(*key_aliases.values())


class _PickleByValue:
    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of bounded size along with its class. Each Python worker deserialises it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _tune_allocator() -> None:
    """Make the allocator reuse memory between blocks to avoid page faults.

    The C allocator retains up to twice the size of the largest freed allocation; see M_MMAP_THRESHOLD in mallopt(3).
    """
    np.empty(32 * BLOCK_BYTES, np.uint8)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple]:
    """Split batches into size-bounded `(TextBlock, *other columns)` tuples. The first column must be text."""
    _tune_allocator()
    for batch in batches:
        sizes = pc.binary_length(batch.column(0)).fill_null(0).to_numpy() + 1
        for rows in batch_slices(sizes, block_bytes):
            texts, *other_columns = batch[rows].columns
            yield TextBlock.of(texts), *other_columns


def add_columns(
    df: DataFrame, compute: Callable[..., Sequence], schema: str, inputs=("text",)
) -> DataFrame:
    """Add the columns from `compute(block, *other inputs)`, one value per text. Only `inputs` are sent to Python."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_text_blocks(map(pa.RecordBatch.from_struct_array, batches)):
            yield record_batch(compute(*block), output_schema).to_struct_array()

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    result_col = unique_column_name()
    result_df = df.withColumn(result_col, udf(F.struct(*inputs)))
    return (
        result_df.drop(*output_schema.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


def flat_map_blocks(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows produced by `compute(block, *other columns)` for each block. The first column must be text."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            yield record_batch(compute(*block), output_schema)

    return df.mapInArrow(process_batches, schema)

"""Partition documents into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the ids whose hashes start with its prefix. Only oversized buckets are split, on the next bit, so
other shards stay stable as the corpus grows, and the directory maps any id to its shard without scanning the data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridframe.llm.tasks import share, unique_column_name
from gridframe.llm.text import sizes_to_bounds
from gridframe.llm.workspace import checkpoint_and_cleanup

HASH_BITS = 62
SHARD_BYTES = 2**25
TASK_BYTES = 2**25

_BITS_PER_PASS = 8


def _doc_id_hash() -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long")), 64 - HASH_BITS
    )


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


@dataclass(frozen=True)
class ShardDirectory:
    """Buckets covering the whole hash space, sorted by prefix. Stores one entry per bucket rather than per slot."""

    starts: np.ndarray
    depths: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    max_bytes: int

    def prefixes(self) -> list[str]:
        """Return each bucket's hash prefix as a bit string."""
        return [
            f"{start:0{HASH_BITS}b}"[:depth]
            for start, depth in zip(self.starts, self.depths)
        ]

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket index for each hash."""
        return np.searchsorted(self.starts, hashes, "right") - 1

    def tasks(self) -> int:
        """Return the number of write tasks, each sized at about `TASK_BYTES` or one shard, whichever is larger."""
        return int(self.sizes.sum()) // max(TASK_BYTES, self.max_bytes // 2) + 1

    def lanes(self, buckets=slice(None)) -> np.ndarray:
        """Return the number of salt values for each bucket, or 0 if it is within the limit or has a single row."""
        is_oversized = (self.sizes[buckets] > self.max_bytes) & (self.rows[buckets] > 1)
        return is_oversized * -(-self.sizes[buckets] // self.max_bytes)


def _histogram(
    entries_df: DataFrame, prefixes: np.ndarray, depth: int, next_depth: int
) -> list[np.ndarray]:
    """Return the buckets' sorted sub-prefixes at `next_depth`, with total bytes, row count, and min and max hash."""
    prefixes_df = F.broadcast(
        entries_df.sparkSession.createDataFrame(pa.table({"prefix": prefixes}))
    )
    matched_df = entries_df.join(
        prefixes_df, F.shiftright("address", HASH_BITS - depth) == F.col("prefix")
    )
    grouped = matched_df.groupBy(
        F.shiftright("address", HASH_BITS - next_depth).alias("cell")
    )
    table = (
        grouped.agg(F.sum("size"), F.count("*"), F.min("address"), F.max("address"))
        .toArrow()
        .sort_by("cell")
    )
    return [column.to_numpy() for column in table.columns]


def build_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> ShardDirectory:
    """Split buckets until each holds at most `max_bytes` of UTF-8 text, or a single id.

    Each pass computes sizes for several split levels, and later passes aggregate only buckets that are still too large.
    Data collected to the driver scales with shards, not documents; choose a limit that yields at most millions of them.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    entries_df = checkpoint_and_cleanup(
        docs.select(_doc_id_hash().alias("address"), _text_bytes().alias("size"))
    )
    total_bytes = entries_df.agg(F.sum("size")).first()[0] or 0
    leaves, prefixes, depth, step = (
        [],
        np.zeros(1, np.int64),
        0,
        (total_bytes // max_bytes).bit_length() + 1,
    )
    while len(prefixes):
        next_depth = min(depth + step, HASH_BITS)
        bins, *metrics, min_hashes, max_hashes = _histogram(
            entries_df, prefixes, depth, next_depth
        )
        cumulative = np.stack([sizes_to_bounds(metric) for metric in metrics])
        for level in range(depth, next_depth + 1):
            starts, ends = (
                np.searchsorted(bins, edge << (next_depth - level))
                for edge in (prefixes, prefixes + 1)
            )
            sizes, row_counts = cumulative[:, ends] - cumulative[:, starts]
            should_split = sizes > max_bytes
            should_split[should_split] = (
                min_hashes[starts[should_split]] < max_hashes[ends[should_split] - 1]
            )
            bucket_stats = np.stack(
                [
                    prefixes << (HASH_BITS - level),
                    np.full_like(sizes, level),
                    sizes,
                    row_counts,
                ]
            )
            leaves.append(bucket_stats[:, ~should_split])
            prefixes = prefixes[should_split]
            if level < next_depth:
                prefixes = np.concatenate([2 * prefixes, 2 * prefixes + 1])
        depth, step = next_depth, _BITS_PER_PASS
    buckets = np.concatenate(leaves, axis=1)
    return ShardDirectory(*buckets[:, np.argsort(buckets[0])], max_bytes)


def assign_shards(docs: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Add `n_bytes`, the bucket's `depth`, and `shard` ("h" followed by the bucket's prefix).

    Rows with the same id, including null, cannot be split by hash. If they exceed the limit they are salted across
    overflow shards named `<shard>-<salt>-<page>`, whose assignment depends on the input partitioning. As a result,
    only a single-document shard can exceed the limit.
    """
    directory_bc = share(docs.sparkSession, directory)
    bucket_col = unique_column_name()

    @F.arrow_udf("depth int, lanes long")
    def lookup_buckets(hashes: pa.Array) -> pa.Array:
        buckets = directory_bc.value.buckets(hashes.to_numpy())
        depths = directory_bc.value.depths[buckets].astype(np.int32)
        salt_counts = directory_bc.value.lanes(buckets)
        return pa.StructArray.from_arrays([depths, salt_counts], ["depth", "lanes"])

    depth = F.col(bucket_col)["depth"]
    num_salts = F.col(bucket_col)["lanes"]
    max_bytes = directory.max_bytes
    shard_name = F.concat(
        F.lit("h"), F.substring(F.lpad(F.bin(_doc_id_hash()), HASH_BITS, "0"), 1, depth)
    )
    sharded_df = docs.withColumn(
        bucket_col, lookup_buckets.asNondeterministic()(_doc_id_hash())
    )
    sharded_df = sharded_df.withColumns(
        {"n_bytes": _text_bytes(), "depth": depth, "shard": shard_name}
    )
    if not directory.lanes().any():
        return sharded_df.drop(bucket_col)

    salt = F.pmod(F.xxhash64("text", F.spark_partition_id()), num_salts)
    window = Window.partitionBy("shard", bucket_col).orderBy(
        "n_bytes", F.xxhash64("text")
    )
    running_bytes = F.sum("n_bytes").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # A row that crosses a multiple of the limit gets its own page, numbered between those of the adjacent rows.
    page = F.floor((running_bytes - F.col("n_bytes")) / max_bytes) + F.ceil(
        running_bytes / max_bytes
    )
    overflow_df = sharded_df.where(num_salts > 0).withColumn(bucket_col, salt)
    overflow_df = overflow_df.withColumn(
        "shard", F.concat_ws("-", "shard", bucket_col, page)
    )
    return (
        sharded_df.where(num_salts == 0)
        .drop(bucket_col)
        .union(overflow_df.drop(bucket_col))
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write `shards` (one Parquet file each) and then `directory` under a new path, and read the rows back."""
    directory = build_directory(docs, max_bytes)
    spark = docs.sparkSession
    sharded_df = assign_shards(docs, directory)
    num_tasks = max(directory.tasks(), spark.sparkContext.defaultParallelism)
    sharded_df.repartition(num_tasks, "shard").write.partitionBy("shard").parquet(
        f"{path}/shards", compression="zstd"
    )
    directory_table = pa.table(
        {"prefix": directory.prefixes(), "n_bytes": directory.sizes}
    )
    spark.createDataFrame(directory_table).coalesce(1).write.parquet(
        f"{path}/directory"
    )
    return read_shards(spark, path, sharded_df.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read all shards under `path`. `schema` is required if the dataset is empty."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        f"{path}/shards"
    )
